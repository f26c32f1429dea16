"""Deterministic identifiers.

Rows get identifiers derived from a hash of their natural key, so that replaying a batch after a failure or a rerun
produces the same ids instead of fresh random ones.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_MARK = "\u0000"
_SEP = "\u0001"


def key_hash(*cols: Column, salt: str = "") -> Column:
    """Hex SHA-256 of a null-safe encoding of the columns (null and '' hash differently)."""
    parts = [F.lit(salt)] + [F.coalesce(c.cast("string"), F.lit(_NULL_MARK)) for c in cols]
    return F.sha2(F.concat_ws(_SEP, *parts), 256)


def uuid_from(*cols: Column, salt: str = "") -> Column:
    """A UUID-shaped identifier (8-4-4-4-12 hex) from a key."""
    h = key_hash(*cols, salt=salt)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("5"), F.substring(h, 14, 3)),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def object_id_from(*cols: Column, salt: str = "") -> Column:
    """A 24-hex-character identifier, the shape of sample ids in the store."""
    return F.substring(key_hash(*cols, salt=salt), 1, 24)


def uuid_bytes(col: Column) -> Column:
    """The 16 bytes that a UUID's text stands for; null when it isn't hexadecimal."""
    return F.try_to_binary(F.regexp_replace(col, "-", ""), F.lit("hex"))
