"""As-of joins: the latest earlier row of another table, without pairing the rows of a busy key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str] = (),
    slice_of: Callable[[Column], Column] = F.to_date,
) -> DataFrame:
    """Every row of ``left`` with ``match``: the latest row of ``right`` under the same keys and strictly earlier.

    Both tables hold ``keys`` and ``time``. ``match`` is a struct of ``time`` and ``values``, NULL if no row is earlier; of
    rows at the same time, the one with the largest values counts.

    Both tables are laid end to end in the order of time. A running maximum finds the match within a slice of
    time (a day, unless ``slice_of`` says otherwise), and the last row of all earlier slices follows from one
    row for each slice. So a busy key is spread over its slices' tasks, and no row is ever paired with many others.
    """
    asked = left.select(*keys, time, F.struct(*left.columns).alias("_left"))
    seen = right.join(left.select(*keys).distinct(), list(keys), "left_semi")
    both = asked.unionByName(seen.select(*keys, time, F.struct(time, *values).alias("_seen")), allowMissingColumns=True)
    sliced = both.withColumn("_key", F.struct(*keys, slice_of(F.col(time)).alias("_slice")))
    # At equal times the rows that ask come first, so what they see is strictly earlier.
    running = Window.partitionBy("_key").orderBy(time, F.col("_seen").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    within = sliced.withColumn("_within", F.max("_seen").over(running)).where(F.col("_left").isNotNull())
    before = Window.partitionBy(*[F.col("_key")[k] for k in keys]).orderBy(F.col("_key")["_slice"]).rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("_key").agg(F.max("_seen").alias("_last")).select("_key", F.max("_last").over(before).alias("_before"))
    return within.join(slices, "_key").select("_left.*", F.coalesce("_within", "_before").alias("match"))


def latest_fitting(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, amount: str, values: Sequence[str] = ()) -> DataFrame:
    """As ``latest_before``, for rows of ``right`` whose ``amount`` is at least that of the row of ``left``.

    The distinct amounts asked for under a key split its rows of ``right`` into classes: each row belongs to the largest
    amount that it can serve, and a row of ``left`` looks into the classes from its own amount on. So only
    the rows that ask are repeated, once for each such class. Rows of ``left`` must be distinct.
    """
    classes = left.groupBy(*keys).agg(F.array_sort(F.collect_set(amount)).alias("_amounts"))
    served = right.join(classes, list(keys)).withColumn("_class", F.array_max(F.filter("_amounts", lambda a: a <= F.col(amount))))
    asking = left.join(classes, list(keys)).select(
        *left.columns, F.explode(F.filter("_amounts", lambda a: a >= F.col(amount))).alias("_class")
    )
    found = latest_before(asking, served.where("_class is not null"), [*keys, "_class"], time, values)
    return found.groupBy(*left.columns).agg(F.max("match").alias("match"))
