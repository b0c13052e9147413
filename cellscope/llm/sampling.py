"""A bounded sample of a table that is the same however the table is partitioned."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(rows: DataFrame, n: int, *key: str) -> DataFrame:
    """The ``n`` rows with the smallest hashes of ``key``, or all if there are fewer.

    Only hashes below a limit that leaves slightly more than ``n`` rows are ordered, so
    what reaches one task does not grow with the table. The limit widens if repeated keys
    leave too few."""
    hashed = F.xxhash64(*key)
    share = (n + 6 * sqrt(n) + 16) / max(rows.count(), 1)
    while share < 1:
        low = rows.where(hashed < F.lit(int(share * 2**64) - 2**63))
        if low.count() >= n:
            rows = low
            break
        share *= 2
    return rows.orderBy(hashed, *key).limit(n)
