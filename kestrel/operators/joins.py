"""Join forms: keyed joins with NULL-equal keys, cogroup, all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_by_key(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Pair join on ``keys`` where NULL keys match each other, like a keyed pair join.

    The right side's key columns are dropped; the left's are kept.
    """
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_value: str,
    right_value: str,
    *,
    left_name: str = "left_values",
    right_name: str = "right_values",
) -> DataFrame:
    """For every key on either side, both sides' values as sorted lists (empty when absent).

    Both sides are tagged and unioned, then grouped once; NULL keys form one
    group and NULL values are kept (sorted first). Partial lists are combined
    map-side, but a key's lists end up in one row, so they must fit in memory.
    """
    left_type = left.select(F.struct(F.col(left_value).alias("v"))).schema[0].dataType
    right_type = right.select(F.struct(F.col(right_value).alias("v"))).schema[0].dataType
    from_left = left.select(
        *keys, F.struct(F.col(left_value).alias("v")).alias("_l"), F.lit(None).cast(right_type).alias("_r")
    )
    from_right = right.select(
        *keys, F.lit(None).cast(left_type).alias("_l"), F.struct(F.col(right_value).alias("v")).alias("_r")
    )
    tagged = from_left.unionByName(from_right)
    grouped = tagged.groupBy(*keys).agg(
        F.sort_array(F.collect_list("_l")).alias("_ls"), F.sort_array(F.collect_list("_r")).alias("_rs")
    )
    return grouped.select(
        *keys,
        F.transform("_ls", lambda s: s["v"]).alias(left_name),
        F.transform("_rs", lambda s: s["v"]).alias(right_name),
    )


def all_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pairing of a left row with a right row.

    Spark broadcasts a side that its measured size proves small, else it plans a distributed
    product. The output has |left| x |right| rows by definition, so use it only on small sets.
    """
    return left.crossJoin(right)
