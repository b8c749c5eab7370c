"""Count the tokens of byte-level BPE vocabularies with finite-state transducers.

Two deterministic transducers run one after the other. The first cuts a text into words; the second
reads a word's bytes, and each of its transitions carries the number of tokens that the byte adds or
takes away. Neither builds a token list.

A text's characters are dealt into chunks. The first transducer reads all chunks side by side from
each of its states, which gives every chunk a map from entry to exit state; a parallel prefix scan
composes the maps, and so gives each chunk its true entry state. The second transducer has too many
states to list, so transitions are compiled when a text first takes them and kept in a bounded table.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.batches import slices

CHUNK = 64
#: Compiled states that a Python worker keeps; each takes about 0.8 KB.
MAX_STATES = 320_000
END = b"\xff"  # stands between texts; no UTF-8 text holds this byte

# Symbols of the word transducer. A white-space character counts as INNER if another one or the end
# of the text follows; QUOTE2 and QUOTE3 start a contraction of so many characters, such as 's or 're.
LETTER, DIGIT, OTHER, QUOTE2, QUOTE3, LAST_BLANK, LAST_SPACE, INNER, STOP = range(9)
# Its states: what the last character was part of. After CLOSED the next character starts a word.
CLOSED, IN_LETTERS, IN_DIGITS, IN_OTHERS, AFTER_BLANK, IN_SPACES, ONE_LEFT, TWO_LEFT = range(8)


def _word_transducer() -> tuple[np.ndarray, np.ndarray]:
    """For each state and symbol, the next state and whether the character starts a word."""
    to = np.zeros((8, 9), np.uint8)
    starts = np.ones((8, 9), bool)
    for symbol, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHERS), (QUOTE2, ONE_LEFT),
                          (QUOTE3, TWO_LEFT), (LAST_BLANK, AFTER_BLANK), (LAST_SPACE, CLOSED),
                          (INNER, IN_SPACES), (STOP, CLOSED)):
        to[:, symbol] = state
    for state, symbol, after in (
            (IN_LETTERS, LETTER, IN_LETTERS), (AFTER_BLANK, LETTER, IN_LETTERS),
            (ONE_LEFT, LETTER, CLOSED), (TWO_LEFT, LETTER, ONE_LEFT),
            (IN_DIGITS, DIGIT, IN_DIGITS), (AFTER_BLANK, DIGIT, IN_DIGITS), (IN_SPACES, INNER, IN_SPACES),
            *((s, q, IN_OTHERS) for s in (IN_OTHERS, AFTER_BLANK) for q in (OTHER, QUOTE2, QUOTE3))):
        to[state, symbol], starts[state, symbol] = after, False
    return to, starts


NEXT, STARTS = _word_transducer()


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """The symbol of each code point, before what follows it is looked at."""
    found = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, 0x110000)))
    for pattern, symbol in ((r"\p{L}+", LETTER), (r"\p{N}+", DIGIT), (r"\p{White_Space}+", LAST_SPACE)):
        for match in regex.finditer(pattern, every):
            found[match.start():match.end()] = symbol
    found[ord(" ")] = LAST_BLANK
    return found


def _symbols(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The symbol of each character of UTF-8 bytes, and where the characters start."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[at]
    symbols = _classes()[lead]
    wide = np.flatnonzero((lead >= 0x80) & (lead != END[0]))
    if len(wide):
        first, where = lead[wide].astype(np.int64), at[wide]
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        second, third, fourth = (padded[where + k].astype(np.int64) & 63 for k in (1, 2, 3))
        code = np.where(first < 0xE0, (first & 31) << 6 | second, np.where(
            first < 0xF0, (first & 15) << 12 | second << 6 | third,
            (first & 7) << 18 | second << 12 | third << 6 | fourth))
        symbols[wide] = _classes()[code]
    symbols[lead == END[0]] = STOP
    space = (symbols == LAST_BLANK) | (symbols == LAST_SPACE)
    symbols[:-1][space[:-1] & (space[1:] | (symbols[1:] == STOP))] = INNER
    quotes = np.flatnonzero(lead == ord("'"))
    after = np.concatenate([lead, np.zeros(2, np.uint8)])
    one, two = after[quotes + 1], after[quotes + 2]
    symbols[quotes[np.isin(one, list(b"stmd"))]] = QUOTE2
    pairs = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    symbols[quotes[pairs]] = QUOTE3
    return symbols, at


def entry_states(chunks: np.ndarray) -> np.ndarray:
    """The state in which each column of ``chunks`` begins, when the columns follow one another."""
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks.shape[1], axis=1)
    for row in chunks:
        maps = NEXT[maps, row]
    step = 1
    while step < maps.shape[1]:  # now a column's map covers itself and the step - 1 before it
        maps[:, step:] = np.take_along_axis(maps[:, step:], maps[:, :-step], axis=0)
        step *= 2
    return np.concatenate([[CLOSED], maps[CLOSED, :-1]]).astype(np.uint8)


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words and ends of texts start in UTF-8 bytes, each of whose texts ends with END."""
    symbols, at = _symbols(data)
    chunks = np.full(-(-len(symbols) // CHUNK) * CHUNK, STOP, np.uint8)
    chunks[:len(symbols)] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(-1, CHUNK).T)
    state = entry_states(chunks)
    starts = np.empty(chunks.shape, bool)
    for k, row in enumerate(chunks):
        starts[k] = STARTS[state, row]
        state = NEXT[state, row]
    return at[starts.T.ravel()[:len(at)]]


class TokenCounter:
    """Transducers for one vocabulary, given as the JSON text of a byte-level BPE tokenizer."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        self.specials = [t["content"].encode() for t in spec["added_tokens"]]
        special = {t["content"] for t in spec["added_tokens"]}
        spell = lambda piece: bytes(byte_of[c] for c in piece)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(spell(a), spell(b)): k for k, (a, b) in reversed(list(enumerate(merges)))}
        self.fits: dict[int, bool] = {}
        # A tree of the tokens that their own spelling encodes to; others never occur. Token 0 is none.
        self.spelling = [b""]
        self.children: dict[int, int] = {}
        self.token = [0]
        for token in (spell(piece) for piece in model["vocab"] if piece not in special):
            if len(token) > 1 and self.merge(token) != [token]:
                continue
            node = 0
            for byte in token:
                if node << 8 | byte not in self.children:
                    self.children[node << 8 | byte] = len(self.token)
                    self.token.append(0)
                node = self.children[node << 8 | byte]
            self.token[node] = len(self.spelling)
            self.spelling.append(token)
        self.grows = {parent >> 8 for parent in self.children}
        self.reset()

    def reset(self) -> None:
        start = (128 << 48,)
        self.keys = [start]
        self.ids = {start: 0}
        self.columns = np.full(256, -1, np.int16)
        self.seen: list[int] = []
        self.table = np.full((1024, 32), -1, np.int32)

    def merge(self, word: bytes) -> list[bytes]:
        """The tokens of a short string, by merging the pair of lowest rank until none is left."""
        parts = [word[k:k + 1] for k in range(len(word))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get(pair, len(self.ranks)), k) for k, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def fit(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` in an encoding; 0 stands for a word's start."""
        pair = before << 24 | token
        if pair not in self.fits:
            if len(self.fits) > 500_000:
                self.fits.clear()
            left, right = self.spelling[before], self.spelling[token]
            self.fits[pair] = not before or self.merge(left + right) == [left, right]
        return self.fits[pair]

    def follow(self, key: tuple[int, ...], byte: int) -> tuple[tuple[int, ...], int]:
        """The state after ``key`` and ``byte``, and by how much the byte changes the token count.

        A state lists the places from which a token may still be growing. Each is one number: its node
        in the tree, from bit 24 the last token before that place, and from bit 48 the count there less
        the count now, plus 128. Two tokens stand side by side in an encoding just if their joint
        spelling encodes to the two; so exactly one growing token ends here and fits what stands before.
        """
        growing, last, change = [], 0, 0
        for place in key:
            node = self.children.get((place & 0xFFFFFF) << 8 | byte)
            if node is None:
                continue
            before = place >> 24 & 0xFFFFFF
            if node in self.grows:
                growing.append(place >> 24 << 24 | node)
            if not last and (token := self.token[node]) and self.fit(before, token):
                last, change = token, (place >> 48) - 127
        shift = change << 48
        return (*(place - shift for place in growing), 128 << 48 | last << 24), change

    def compile(self, state: int, column: int) -> int:
        """The table's entry for a transition: 256 times the next state, plus the change and 128.

        Returns -2 if the next state is new and the table is full.
        """
        key, change = self.follow(self.keys[state], self.seen[column])
        if key not in self.ids:
            if len(self.keys) >= MAX_STATES:
                return -2
            self.ids[key] = len(self.keys)
            self.keys.append(key)
            if len(self.keys) > len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, column] = entry = self.ids[key] << 8 | change + 128
        return entry

    def to_columns(self, data: np.ndarray) -> np.ndarray:
        """Each byte's column in the table, which has columns only for bytes met so far."""
        for byte in np.flatnonzero(np.bincount(data, minlength=256)):
            if self.columns[byte] < 0:
                self.columns[byte] = len(self.seen)
                self.seen.append(int(byte))
        while len(self.seen) > self.table.shape[1]:
            self.table = np.concatenate([self.table, np.full_like(self.table, -1)], axis=1)
        return self.columns[data].astype(np.uint8)

    def finish(self, state: int, rest: bytes) -> int:
        """The tokens that the rest of a word adds, read one column after the other."""
        total, key = 0, None
        for column in rest:
            if key is None:
                entry = int(self.table[state, column])
                if entry < 0:
                    entry = self.compile(state, column)
                if entry >= 0:
                    state, total = entry >> 8, total + (entry & 255) - 128
                    continue
                key = self.keys[state]
            key, change = self.follow(key, self.seen[column])
            total += change
        return total

    def words(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The token count of each word, all words being read side by side."""
        if len(self.keys) > MAX_STATES * 0.9:
            self.reset()
        data = self.to_columns(data)
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        counts = np.zeros(len(start), np.int64)
        state = np.zeros(len(start), np.int64)
        dropped = np.zeros(len(start), bool)
        active, k = len(start), 0
        ends = np.searchsorted(-length, -np.arange(1, 65), side="right")
        while True:
            active = int(ends[k]) if k < 64 else int(np.searchsorted(-length, -(k + 1), side="right"))
            if active < 32:
                break
            byte = data[start[:active] + k]
            entry = self.table[state[:active], byte]
            if entry.min() < 0:
                lacks = np.flatnonzero(entry < 0)
                wanted, back = np.unique(state[lacks] << 8 | byte[lacks], return_inverse=True)
                entry[lacks] = np.array([self.compile(int(w) >> 8, int(w) & 255) for w in wanted])[back]
                full = lacks[(entry[lacks] == -2) & ~dropped[lacks]]
                for w in full:
                    at = int(start[w])
                    counts[w] += self.finish(int(state[w]), data[at + k:at + int(length[w])].tobytes())
                dropped[full] = True
                entry[entry < 0] = 128
            state[:active] = entry >> 8
            counts[:active] += np.where(dropped[:active], 0, (entry & 255) - 128)
            k += 1
        for w in range(active):
            if not dropped[w]:
                at = int(start[w])
                counts[w] += self.finish(int(state[w]), data[at + k:at + int(length[w])].tobytes())
        result = np.empty_like(counts)
        result[order] = counts
        return result

    def count(self, texts: list[bytes | None]) -> np.ndarray:
        """The number of tokens of each text; a special token's own string counts as that token."""
        parts, owner = [], []
        extra = np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            pieces = [text or b""]
            for special in self.specials:
                if special in pieces[0] or len(pieces) > 1:
                    split = [p.split(special) for p in pieces]
                    extra[k] += sum(len(p) - 1 for p in split)
                    pieces = [x for p in split for x in p]
            parts += pieces
            owner += [k] * len(pieces)
        data = np.frombuffer(END.join(parts) + END, np.uint8)
        start = word_starts(data)
        length = np.diff(start, append=len(data))
        stop = data[start] == END[0]
        text_of = np.asarray(owner)[np.cumsum(stop)[~stop]]
        counts = self.words(data, start[~stop], length[~stop])
        return extra + np.bincount(text_of, counts, len(texts)).astype(np.int64)


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary_file: str) -> Column:
    """The number of tokens of a text column under a byte-level BPE vocabulary; a null text has 0.

    ``vocabulary_file`` is the tokenizer's JSON file, read where the session runs and sent along.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array(np.concatenate([counter.count(part) for part in slices(texts)] or [[]]), pa.int64())

    return count(text)


def token_counts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """One row per document: its id, n_bytes, n_tokens, and whether it has more tokens than ``limit``.

    A null or empty text has no bytes and no tokens; repeated rows stay.
    """
    counted = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col(text_col), vocabulary_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
