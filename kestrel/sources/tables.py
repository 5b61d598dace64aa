"""Loading the Parquet tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Parquet carries its own schema."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
