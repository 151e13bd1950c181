"""Keyed uniform draws.

``rand(seed)`` depends on how rows are partitioned, so a sample drawn with it changes
when the cluster or the input layout changes.  A keyed draw hashes a salt and a row key
instead: the same key and salt give the same number on any cluster, in any engine that
has MD5.  The draw is the first 8 hex digits of ``md5("<salt>:<key>")`` over 2**32, a
uniform value on [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(key: str | Column, salt: str) -> Column:
    """Uniform draw on [0, 1) determined by ``salt`` and the key column."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def draw_sql(key_sql: str, salt: str) -> str:
    """The same draw written for DuckDB, for cross-checking results in SQL."""
    return (
        f"(CAST(CAST(concat('0x', substr(md5(concat('{salt}:', CAST({key_sql} AS VARCHAR))), 1, 8))"
        f" AS BIGINT) AS DOUBLE) / {TWO_POW_32})"
    )


def salt(seed: int, purpose: str) -> str:
    """Salt naming the seed and what the draw is for, so unrelated draws stay independent."""
    return f"{seed}:{purpose}"
