"""Partition layout: clustering, balancing, compaction, per-partition profiles and
functions that see a whole partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel import sinks
from kestrel.session import scratch_path


def cluster_by(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition into ``n`` partitions so equal keys (NULL included) share one.

    The rows are written at once to a scratch folder, one sub-folder per partition,
    where several tasks share a frequent key. Each partition then reads its sub-folder:
    Parquet columns are much smaller than the same rows in a shuffle.
    """
    folder = scratch_path(df.sparkSession, "clustered")
    number = F.col("_partition")
    numbered = df.withColumn("_partition", F.pmod(F.hash(*keys), F.lit(n)))
    sinks.write_parquet(numbered, folder, partition_by=["_partition"])
    stored = df.sparkSession.read.schema(numbered.schema).parquet(folder)
    # Spark puts a union of nothing but single partitions into one partition. Rows without a number
    # do not exist, but a scan for them is not a single partition and keeps the others apart.
    parts = [stored.where(number == i).coalesce(1) for i in range(n)]
    return reduce(DataFrame.union, parts, stored.where(number.isNull())).drop("_partition")


def balance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin)."""
    return df.repartition(n)


def compact(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to at most ``n`` without a shuffle."""
    return df.coalesce(n)


def with_partition_index(df: DataFrame, name: str = "partition_index") -> DataFrame:
    """Tag each row with the number of the partition that processes it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per non-empty partition with its share and its size relative to the mean.

    The totals are a window over the per-partition counts, one row per
    partition, so the final step is small however large the input is.
    """
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        "partition",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        (F.col("rows") / F.avg("rows").over(everything)).alias("skew"),
    )


def map_partitions(
    df: DataFrame,
    fn: Callable[[int, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``fn(partition_index, batches)`` once per partition on the executors.

    The function sees the partition as a stream of Arrow batches, so a large
    partition is never held in memory at once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        yield from fn(TaskContext.get().partitionId(), batches)

    return df.mapInArrow(run, schema)


def unique_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Attach a unique, increasing, non-negative 64-bit id (not consecutive)."""
    return df.withColumn(name, F.monotonically_increasing_id())
