"""Replacement values that only the holder of a secret can trace back."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 64


def keyed_digest(value: Column | str, secret: bytes, purpose: str) -> Column:
    """HMAC-SHA-256 of a text in hex, null for null; another ``purpose`` gives unrelated digests.

    The secret is part of the query plan: who may read the session's plans and event log can read it there.
    """
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK_BYTES else secret).ljust(BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(F.lit(bytearray(purpose.encode() + b"\0")), (F.col(value) if isinstance(value, str) else value).cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
