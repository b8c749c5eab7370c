"""Helpers for Python functions that take Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Bytes of text that the numpy code works on at once; its temporary arrays take some 40 times this.
SLICE_BYTES = 500_000


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[list[bytes | None]]:
    """The texts in order as UTF-8, in lists of about ``most`` bytes; a longer text comes alone."""
    part: list[bytes | None] = []
    size = 0
    for text in texts.cast(pa.large_binary()):
        value = text.as_py()
        length = len(value or b"")
        if part and size + length > most:
            yield part
            part, size = [], 0
        part.append(value)
        size += length
    if part:
        yield part


#: Lower case for A to Z, and a blank for ASCII characters other than letters and digits.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or "").encode().translate(LOWER).split()
