"""Reproducible keyed sampling.

``df.sample`` depends on how rows are split into partitions.  The keyed rule
here depends only on the key: a row is kept when the first 8 hex digits of
MD5('<seed>:<key1>:<key2>...') read as an unsigned integer, modulo 10000, are
below fraction x 10000.  Rows that share a key are kept or dropped together,
and any engine with MD5 reproduces the sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10000


def keyed_sample_predicate(keys: list[Column], seed: int = 7, fraction: float = 0.01) -> Column:
    """True for rows the keyed rule keeps; keys are rendered as text and joined by ':'."""
    parts: list[Column] = [F.lit(str(seed))]
    for key in keys:
        parts += [F.lit(":"), key.cast("string")]
    digest_head = F.substring(F.md5(F.concat(*parts)), 1, 8)
    bucket = F.conv(digest_head, 16, 10).cast("bigint") % BUCKETS
    return bucket < F.lit(int(round(fraction * BUCKETS)))
