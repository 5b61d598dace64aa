"""Ranking and running aggregates within groups.

``rank_within_groups`` never sorts a whole group in one task: rows are counted
per (group, value, slice) by a partial aggregate, where the slice is a hash of
the row. That small table of counts is ranked per group; whole rows are
shuffled once, on (group, value, slice), to number ties, and then joined to
the ranked counts on those same columns.

``running_totals`` splits each group by a bucket of its order key, sums
every (group, bucket) with its own small window and adds the totals of the
earlier buckets from a per-bucket table. ``best_row_per_group`` and
``ties_for_best`` use partial aggregates (``min_by``, ``max``) instead of
sorting groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir

_GROUP = "_kestrel_group"
_SLICE = "_kestrel_slice"
_TIE_INDEX = "_kestrel_tie_index"
_TIE_COUNT = "_kestrel_tie_count"
_OFFSET = "_kestrel_offset"


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    *,
    descending: bool = True,
    rank_col: str = "rank",
    dense_rank_col: str = "dense_rank",
    row_number_col: str = "row_number",
    best_col: str | None = None,
    slices: int = 32,
) -> DataFrame:
    """Add rank, dense rank, a row number and the group's best value.

    Groups compare NULL keys as equal. ``rank`` is 1 + the rows with a better
    value, ``dense_rank`` 1 + the distinct better values, and ``row_number`` a
    position 1..n consistent with the order (ties in no particular order).
    ``best_col`` receives the group's largest value when descending (else the
    smallest). ``order_col`` must not be NULL. Equal values of a group are spread
    over ``slices`` tasks by a hash of the whole row.
    """
    keyed = df.withColumn(_GROUP, F.struct(*[F.col(c) for c in group_cols]))
    value = F.col(order_col)
    rows = keyed.withColumn(_SLICE, F.pmod(F.xxhash64(*df.columns), F.lit(slices)))
    # Rows per (group, value, slice): a partial aggregate, tiny after the map side.
    counts = rows.groupBy(_GROUP, order_col, _SLICE).agg(F.count(F.lit(1)).alias(_TIE_COUNT))

    better_first = value.desc() if descending else value.asc()
    per_group = Window.partitionBy(_GROUP)
    by_value = per_group.orderBy(better_first)
    by_value_slice = per_group.orderBy(better_first, F.col(_SLICE).asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    same_value = Window.partitionBy(_GROUP, order_col)
    stats = counts.select(
        _GROUP,
        order_col,
        _SLICE,
        (F.sum(_TIE_COUNT).over(by_value) - F.sum(_TIE_COUNT).over(same_value) + 1)
        .cast("int")
        .alias(rank_col),
        F.dense_rank().over(by_value).alias(dense_rank_col),
        F.coalesce(F.sum(_TIE_COUNT).over(by_value_slice), F.lit(0)).alias(_OFFSET),
        *(
            [(F.max(value) if descending else F.min(value)).over(per_group).alias(best_col)]
            if best_col
            else []
        ),
    )
    # Position among equal values of one slice; the only shuffle of whole rows.
    tie = Window.partitionBy(_GROUP, order_col, _SLICE).orderBy(value)
    numbered = rows.withColumn(_TIE_INDEX, F.row_number().over(tie))
    out = numbered.join(stats, [_GROUP, order_col, _SLICE]).withColumn(
        row_number_col, (F.col(_OFFSET) + F.col(_TIE_INDEX)).cast("int")
    )
    return out.drop(_GROUP, _SLICE, _TIE_INDEX, _TIE_COUNT, _OFFSET)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order: Sequence[Column],
    value_col: str,
    *,
    sum_col: str = "running_sum",
    count_col: str = "running_count",
    through_bucket_col: str | None = None,
    through_field: str | None = None,
) -> DataFrame:
    """Row-by-row running sum and count of ``value_col`` within each group.

    ``order`` is the total order inside a group and must begin with
    ``bucket_col`` (ascending), e.g. the day of a timestamp that ``order``
    starts with. ``through_bucket_col`` additionally receives the sum over all
    rows up to and including the whole current bucket (a RANGE frame on the
    bucket). Where one value can have very many rows, let the bucket be a struct of the value and a
    range of the next order key, and name the value as ``through_field``: the RANGE frame then
    goes by the value, while its rows are spread over several buckets.

    Each (group, bucket) is summed with its own small window, and the totals of
    all earlier buckets are added from a per-bucket table, so a large group is
    spread over its buckets' tasks.
    """
    keys = [*group_cols, bucket_col]
    keyed = df.withColumn("_k", F.struct(*[F.col(c) for c in keys]))
    # Rows are shuffled once, on the (group, bucket) struct; the join below
    # reuses that partitioning and moves only the small offsets table.
    local = Window.partitionBy("_k").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = keyed.withColumn("_local_sum", F.sum(value_col).over(local)).withColumn(
        "_local_count", F.count(F.lit(1)).over(local)
    )
    totals = keyed.groupBy("_k").agg(F.sum(value_col).alias("_b_sum"), F.count(F.lit(1)).alias("_b_count"))
    group_key = F.struct(*[F.col("_k")[c] for c in group_cols])
    before = Window.partitionBy(group_key).orderBy(F.col("_k")[bucket_col].asc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket = F.col("_k")[bucket_col]
    through = Window.partitionBy(group_key).orderBy(bucket[through_field] if through_field else bucket)
    offsets = totals.select(
        "_k",
        F.coalesce(F.sum("_b_sum").over(before), F.lit(0)).alias("_off_sum"),
        F.coalesce(F.sum("_b_count").over(before), F.lit(0)).alias("_off_count"),
        *([F.sum("_b_sum").over(through).alias(through_bucket_col)] if through_bucket_col else []),
    )
    joined = rows.join(offsets, "_k")
    out = joined.withColumn(sum_col, F.col("_off_sum") + F.col("_local_sum")).withColumn(
        count_col, F.col("_off_count") + F.col("_local_count")
    )
    return out.drop("_k", "_local_sum", "_local_count", "_off_sum", "_off_count")


def best_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Exactly one row per group: the first by ``order``.

    Uses ``min_by`` over a struct of the order keys, an aggregate with a
    map-side partial step, so a hot group is reduced before the shuffle.
    """
    others = [c for c in df.columns if c not in group_cols]
    sort_key = F.struct(*order)
    picked = df.groupBy(*group_cols).agg(
        F.min_by(F.struct(*[F.col(c) for c in others]), sort_key).alias("_kestrel_best")
    )
    return picked.select(*group_cols, *[F.col(f"_kestrel_best.{c}").alias(c) for c in others])


def ties_for_best(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *, largest: bool = True
) -> DataFrame:
    """Every row whose value equals its group's best (largest or smallest).

    The best value per group is a partial-aggregated ``max``/``min``; rows are
    then matched to it by a join instead of ranking each group in one task.
    With no group columns the single best value is broadcast.
    """
    agg = F.max(value_col) if largest else F.min(value_col)
    if not group_cols:
        best = df.agg(agg.alias("_kestrel_best_value"))
        return df.join(
            F.broadcast(best), F.col(value_col) == F.col("_kestrel_best_value")
        ).drop("_kestrel_best_value")
    key = F.struct(*[F.col(c) for c in group_cols])
    keyed = df.withColumn(_GROUP, key)
    best = keyed.groupBy(_GROUP).agg(agg.alias("_kestrel_best_value"))
    return (
        keyed.join(best, _GROUP)
        .where(F.col(value_col) == F.col("_kestrel_best_value"))
        .drop(_GROUP, "_kestrel_best_value")
    )


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    *,
    current: bool = True,
    slice_of: Callable[[Column], Column] = F.to_date,
) -> DataFrame:
    """Add ``out``: the largest ``value`` of the group so far, in ascending order of the time ``order_col``.

    ``current=False`` leaves out the row itself. Each slice of time (a day, unless ``slice_of`` says otherwise) has a
    small window of its own, and one row per slice carries the maximum on, so a large group is spread over its slices' tasks.
    """
    sliced = df.withColumn("_key", F.struct(*group_cols, slice_of(F.col(order_col)).alias("_slice"))).withColumn("_value", value)
    running = Window.partitionBy("_key").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    before = Window.partitionBy(*[F.col("_key")[c] for c in group_cols]).orderBy(F.col("_key")["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("_key").agg(F.max("_value").alias("_last")).select("_key", F.max("_last").over(before).alias("_before"))
    within = sliced.withColumn("_within", F.max("_value").over(running))
    # Slices are nearly as many as rows where groups are small, so they never pass through the driver in a broadcast.
    return within.join(slices.hint("merge"), "_key").select(*df.columns, F.greatest("_within", "_before").alias(out))


def rows_below(df: DataFrame, value_col: str) -> DataFrame:
    """``(value, rows, below)``: each distinct value, its number of rows, and the rows with a smaller value.

    Rows are counted per value first. The values are then dealt out by range, so that
    each task adds up its own range and the totals of the ranges before it complete the sum. Nothing but
    one total for each range meets in one task. NULL is below all other values.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(F.col(value_col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    # Which range a value falls into must not change when a task runs again.
    ranged = counts.repartitionByRange("value").withColumn("_range", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_range").agg(F.sum("rows").alias("_total"))
    earlier = F.sum("_total").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    smaller = F.sum("rows").over(Window.partitionBy("_range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("_range", F.coalesce(earlier, F.lit(0)).alias("_earlier"))
    return ranged.withColumn("_smaller", F.coalesce(smaller, F.lit(0))).join(F.broadcast(offsets), "_range").select(
        "value", "rows", (F.col("_earlier") + F.col("_smaller")).alias("below")
    )
