"""Text lines: the corpus table and plain text folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every text file under ``folder`` as ``value`` (no line break)."""
    return spark.read.option("recursiveFileLookup", "true").text(folder).select("value")
