"""Reading landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_inferred(spark: SparkSession, folder: str, sep: str = ",") -> DataFrame:
    """CSV files with a header row; the reader infers each column's type.

    Inference makes one extra pass over the files; malformed lines become
    NULL fields rather than failing the read.
    """
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "true")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", "true")
        .csv(folder)
    )
