"""Writers: text, Parquet, ORC and partitioned layouts, each into a caller-chosen folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

_MODES = {"error", "errorifexists", "overwrite", "append", "ignore"}


def _mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_text(df: DataFrame, folder: str, column: str, *, overwrite: bool = False) -> None:
    """One output line per row; fails on an existing folder unless ``overwrite``."""
    df.select(column).write.mode(_mode(overwrite)).text(folder)


def write_parquet(
    df: DataFrame, folder: str, *, overwrite: bool = False, partition_by: list[str] | None = None
) -> None:
    """Parquet files; one sub-folder per value of ``partition_by`` when given.

    Partitioned writes are rebalanced on the partition columns first, so each
    task writes few folders, and adaptive execution splits a hot value's rows
    over several tasks instead of one.
    """
    if partition_by:
        df = rebalanced(df, partition_by)
    writer = df.write.mode(_mode(overwrite))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    """Group rows by ``columns`` into evenly sized partitions, splitting skewed values."""
    return df.hint("rebalance", *columns)


def write_orc(df: DataFrame, folder: str, *, overwrite: bool = False) -> None:
    """ORC files; fails on an existing folder unless ``overwrite``."""
    df.write.mode(_mode(overwrite)).orc(folder)
