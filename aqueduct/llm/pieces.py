"""Encode and decode texts with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of adjacent symbol pairs that form a vocabulary piece, takes the pair of
the highest score (the leftmost of equals), merges it and adds its new neighbours. No piece of such a
vocabulary holds a blank after another character, so a text is cut before each run of blanks. The
parts of many texts then go through their agendas side by side, one merge in each at a time, as numpy
arrays; only very long parts have a heap of their own. The sentencepiece library encodes every text as
well, and where one differs, its ids are taken.
"""

from __future__ import annotations

import heapq
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
#: Parts of more characters get a heap, as each of their merges would cost a pass over all others.
LONG_PART = 100
#: Texts are worked on in slices of about so many characters.
SLICE_CHARS = 250_000
NONE = np.int64(1) << 30
RESULT = "ids array<int>, decoded string"


class Pairs:
    """A hash table from pairs of piece ids to the id of their joint piece, read by numpy arrays."""

    def __init__(self, joint: dict[tuple[int, int], int]):
        self.bits = max(4, (len(joint) * 4).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.found = np.full(1 << self.bits, -1, np.int64)
        self.tries = 1
        for (left, right), piece in joint.items():
            key = left << 24 | right
            slot, tries = int(self.slot(np.array([key]))[0]), 1
            while self.keys[slot] >= 0:
                slot, tries = (slot + 1) % len(self.keys), tries + 1
            self.keys[slot], self.found[slot] = key, piece
            self.tries = max(self.tries, tries)

    def slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The joint piece of each pair, or -1."""
        keys = left << 24 | right
        slot = self.slot(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.found[slot], -1)
        open_ = np.flatnonzero((held != keys) & (held >= 0))
        for k in range(1, self.tries):
            if not len(open_):
                break
            at = (slot[open_] + k) % len(self.keys)
            held = self.keys[at]
            hit = held == keys[open_]
            found[open_[hit]] = self.found[at[hit]]
            open_ = open_[~hit & (held >= 0)]
        return found


class PieceCodec:
    """A vocabulary with byte pieces for unknown characters, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        normal = [i for i in range(size) if not (is_byte[i] or self.library.is_control(i)
                                                 or self.library.is_unknown(i) or self.library.is_unused(i))]
        if any(BLANK in pieces[i].lstrip(BLANK) for i in normal):
            raise ValueError("the vocabulary has pieces with a blank inside; texts can't be cut at blanks")
        self.ids = {pieces[i]: i for i in normal}
        self.pieces = pieces
        self.scores = {pieces[i]: self.library.get_score(i) for i in normal}
        self.byte_ids = np.zeros(256, np.int64)
        for i in np.flatnonzero(is_byte):
            self.byte_ids[int(pieces[i][3:-1], 16)] = i
        # What each id decodes to; a blank is a space.
        self.spelling = pa.array([bytes([int(p[3:-1], 16)]) if b else p.replace(BLANK, " ").encode()
                                  for p, b in zip(pieces, is_byte)], pa.binary())
        self.of_char = np.full(0x110000, -1, np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        self.of_char[ord(" ")] = self.of_char[ord(BLANK)]
        self.pairs = Pairs({(self.ids[p[:k]], self.ids[p[k:]]): i for p, i in self.ids.items()
                            for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids})
        # The place of each piece when sorted by falling score; equal scores share one.
        _, self.rank = np.unique(-np.array([self.library.get_score(i) for i in range(size)]), return_inverse=True)

    def encode_part(self, text: str) -> list[int]:
        """The ids of a text whose blanks are all at its start."""
        symbols: list[str | None] = list(text)
        before, after = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
        agenda: list[tuple[float, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                joint = symbols[left] + symbols[right]
                if joint in self.scores:
                    heapq.heappush(agenda, (-self.scores[joint], left, joint))

        for k in range(len(symbols) - 1):
            offer(k, k + 1)
        while agenda:
            _, left, joint = heapq.heappop(agenda)
            right = after[left]
            # An entry is stale if either symbol has since been merged into another.
            if symbols[left] is None or right >= len(symbols) or symbols[left] + symbols[right] != joint:
                continue
            symbols[left], symbols[right] = joint, None
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            offer(before[left], left)
            offer(left, after[left])
        return [i for symbol in symbols if symbol is not None for i in (
            [self.ids[symbol]] if symbol in self.ids else self.byte_ids[list(symbol.encode())].tolist())]

    def merge(self, symbols: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The symbols after all merges, with -2 in place of those merged into the one before them.

        ``length`` has the number of symbols of each part; the parts follow one another.
        """
        result = symbols.copy()
        at = np.arange(len(symbols))

        def joints(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found = self.pairs.get(symbols[left], symbols[left + 1])
            return found, np.where(found >= 0, self.rank[found], NONE)

        joint, rank = np.full(len(symbols), -1), np.full(len(symbols), NONE)
        inner = np.ones(len(symbols), bool)
        inner[np.cumsum(length) - 1] = False
        inner = np.flatnonzero(inner)
        joint[inner], rank[inner] = joints(inner)
        while len(symbols):
            start = np.cumsum(length) - length
            best = np.minimum.reduceat(rank << 32 | np.arange(len(rank)), start)
            open_ = best < NONE << 32
            left = best[open_] & 0xFFFFFFFF
            symbols[left] = result[at[left]] = joint[left]
            result[at[left + 1]] = -2
            keep = np.repeat(open_, length)
            keep[left + 1] = False
            left = (np.cumsum(keep) - 1)[left]
            symbols, at, joint, rank = symbols[keep], at[keep], joint[keep], rank[keep]
            length = length[open_] - 1
            end = np.cumsum(length)
            joint[left], rank[left] = -1, NONE
            for pair in (left[left + 1 < end], left[left > end - length] - 1):
                joint[pair], rank[pair] = joints(pair)
        return result

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        size = np.array([len(t) + 1 if t else 0 for t in texts])
        chars = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le"), np.uint32)
        if not len(chars):
            return np.zeros(0, np.int64), size
        blank = (chars == ord(" ")) | (chars == ord(BLANK))
        first = blank & ~np.concatenate([[False], blank[:-1]])
        text_start = (np.cumsum(size) - size)[size > 0]
        first[text_start] = True
        start = np.flatnonzero(first)
        length = np.diff(start, append=len(chars))
        symbols = self.of_char[chars]
        long = length > LONG_PART
        short = np.repeat(~long, length)
        merged = np.full(len(chars), -2)
        merged[short] = self.merge(symbols[short], length[~long])
        # Characters that aren't in the vocabulary become the pieces of their bytes, and long parts
        # come from their own agendas: both put several ids at one place.
        more = {int(k): self.byte_ids[list(chr(chars[k]).encode())] for k in np.flatnonzero(merged == -1)}
        for k, n in zip(start[long], length[long]):
            part = chars[k:k + n].tobytes().decode("utf-32-le").replace(" ", BLANK)
            more[int(k)] = np.array(self.encode_part(part))
        count = (merged >= 0).astype(np.int64)
        for k, ids in more.items():
            count[k] = len(ids)
        ids = np.repeat(merged, count)
        if more:
            end = np.cumsum(count)
            for k, found in more.items():
                ids[end[k] - len(found):end[k]] = found
        total = np.concatenate([[0], np.cumsum(count)])
        return ids, np.diff(total[np.concatenate([[0], np.cumsum(size)])])

    def checked(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode``, but with the library's ids for all texts if it gives others for one of them."""
        ids, count = self.encode(texts)
        every = self.library.encode(texts, num_threads=1)
        sizes = np.fromiter(map(len, every), np.int64, len(every))
        truth = np.fromiter(chain.from_iterable(every), np.int64, sizes.sum())
        return (ids, count) if np.array_equal(count, sizes) and np.array_equal(ids, truth) else (truth, sizes)

    def decode(self, ids: np.ndarray, count: np.ndarray) -> list[bytes]:
        """What the ids of each text stand for, without the blank put before a text."""
        ends = pa.array(np.concatenate([[0], np.cumsum(count)]), pa.int32())
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.spelling.take(pa.array(ids))), b"")
        return [text.as_py()[1:] for text in joined]


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encoded(texts: pa.Array, own: PieceCodec) -> pa.StructArray:
    """ids of each text, and decoded, the text that they stand for."""
    every, counts, decoded = [np.zeros(0, np.int64)], [0], []

    def work(part: list[str]) -> None:
        ids, count = own.checked(part)
        every.append(ids)
        counts.extend(count.tolist())
        decoded.extend(own.decode(ids, count))

    part, size = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        size += len(part[-1])
        if size >= SLICE_CHARS:
            work(part)
            part, size = [], 0
    if part:
        work(part)
    ids = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(np.concatenate(every), pa.int32()))
    return pa.StructArray.from_arrays([ids, pa.array(decoded, pa.binary()).cast(pa.string())], ["ids", "decoded"])


def coded(text: Column, model_file: str) -> Column:
    """ids and decoded of a text column; a null text counts as empty.

    ``model_file`` is read where the session runs and sent along.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf(RESULT)
    def code(texts: pa.Array) -> pa.Array:
        return encoded(texts, codec(model))

    return code(text)


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ids (the numbers of its pieces, in order) and decoded, the text that these stand for.

    A null or empty text has no ids. Repeated rows stay.
    """
    return docs.select(F.col(id_col), coded(F.col(text_col), model_file).alias("coded")).select(id_col, "coded.*")


def digests() -> list[Column]:
    """n_tokens, ids_sha256 and decoded_sha256 of rows with ids and decoded; ids count as decimal numbers joined by commas."""
    return [F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256")]
