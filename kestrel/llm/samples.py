"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All rows if there are at most ``max_rows``, else about that many, chosen by a hash of
    ``key``. The choice depends on the keys alone, so a recomputed task picks the same rows."""
    total = rows.count()
    if total <= max_rows:
        return rows
    buckets = 1 << 30
    chosen = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(buckets))
    return rows.where(chosen < F.lit(int(buckets * max_rows / total)))
