"""Pseudonyms that only the holder of a secret key can link to the ids behind them."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, functions as F

BLOCK = 64


def pseudonym(value: Column, key: bytes, kind: str) -> Column:
    """The keyed SHA-256 checksum (HMAC) of an id of some kind, in lower-case hex; NULL stays NULL.

    Equal ids of one kind have equal pseudonyms under one key. Without the key nobody can tell
    an id from its pseudonym, not even by trying all ids. The key becomes part of the
    query plan: set ``spark.sql.redaction.string.regex`` where plans are logged.
    """
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.encode(F.concat(F.lit(f"{kind}:"), value), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)
