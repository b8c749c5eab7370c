"""Codes that stand for ids and can't be traced back without a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_code(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text's UTF-8 bytes as lowercase hex; null stays null.

    It uses Spark's own SHA-256, so no Python runs on the executors. Whoever reads the query's plan, as in
    event logs, can make the same codes.
    """
    key = (secret if len(secret) <= BLOCK else hashlib.sha256(secret).digest()).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)
