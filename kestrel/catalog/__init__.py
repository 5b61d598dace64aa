"""Catalog tables: managed, external, partitioned and bucketed, with safe reruns.

Tables lie in the database ``kestrel``, whose files are under the shared folder.

With Spark's in-memory catalog a table lives only as long as its session,
while its files stay in the warehouse; a later session could not create a
managed table of the same name over them. Table names therefore carry the
application id unless the catalog is persistent (Hive).
"""

from __future__ import annotations

import hashlib
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.session import scratch_path, stable_path

DATABASE = "kestrel"


def table_name(spark: SparkSession, base: str, *scope: str) -> str:
    """A catalog-safe table name, scoped to ``scope`` strings and, for a session catalog, the app.

    Creates the tables' database if it is absent.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE} LOCATION '{stable_path(spark, 'tables')}'")
    parts = [base]
    if scope:
        parts.append(hashlib.sha1("|".join(scope).encode()).hexdigest()[:10])
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "hive":
        parts.append(re.sub(r"[^0-9A-Za-z]", "", spark.sparkContext.applicationId))
    return f"{DATABASE}.{'_'.join(parts).lower()}"


def create_table_if_absent(
    spark: SparkSession, name: str, ddl: str, partitioned_by: list[str] | None = None, stored_as: str = "parquet"
) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a managed table of Parquet or, with ``stored_as``, other files."""
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING {stored_as}{part}")


def replace_partition(df: DataFrame, name: str, partition: dict[str, str]) -> None:
    """Overwrite one static partition of ``name`` with the rows of ``df``.

    Reloading the same source rewrites its partition instead of appending it
    again, so a repeated or restarted load never doubles rows; other
    partitions are untouched.
    """
    for key, value in partition.items():
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key) or not re.fullmatch(r"[A-Za-z0-9_.\-]+", value):
            raise ValueError(f"unsafe partition spec {key}={value!r}")
    view = f"_kestrel_load_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(view)
    try:
        spec = ", ".join(f"{k} = '{v}'" for k, v in partition.items())
        cols = ", ".join(f"`{c}`" for c in df.columns)
        df.sparkSession.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {cols} FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Replace all rows of an existing table."""
    df.write.insertInto(name, overwrite=True)


def save_partitioned(df: DataFrame, name: str, partition_by: list[str]) -> None:
    """(Re)create ``name`` partitioned by columns taken from the data; partition columns go last.

    Rows are rebalanced on the partition columns first so each task writes
    few partitions and a hot value is split over several tasks.
    """
    df.hint("rebalance", *partition_by).write.mode("overwrite").format("parquet").partitionBy(*partition_by).saveAsTable(name)


def save_bucketed(
    df: DataFrame,
    name: str,
    buckets: int,
    bucket_by: list[str],
    sort_by: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """(Re)create ``name`` hashed into ``buckets`` by ``bucket_by``, each bucket sorted.

    Later joins and aggregations on the bucket columns read the buckets in
    place instead of shuffling. Rows are brought together by bucket first, so the
    number of files follows the data and not the number of input tasks. Each call
    writes to a new folder; what an earlier one wrote can still be read.
    """
    bucket = F.pmod(F.hash(*bucket_by), F.lit(buckets)).alias("_bucket")
    rows = df.select("*", bucket).hint("rebalance", *(partition_by or []), "_bucket").drop("_bucket")
    writer = rows.write.mode("overwrite").format("parquet").option("path", scratch_path(df.sparkSession, "bucketed"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    writer.saveAsTable(name)


def register_external(spark: SparkSession, name: str, folder: str, schema: StructType) -> DataFrame:
    """Declare an external Parquet table over ``folder`` and return it.

    Declared columns missing from the files are an error, never NULL columns.
    Dropping the table later leaves the files in place.
    """
    found = spark.read.parquet(folder).schema
    missing = [f.name for f in schema if f.name not in found.fieldNames()]
    if missing:
        raise ValueError(f"declared columns missing from the files under {folder}: {missing}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=folder, source="parquet", schema=schema)
    return spark.table(name)
