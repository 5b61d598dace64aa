"""Animal jobs over ``animal_lines``: parsing with a declared schema and per-species rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import windows
from kestrel.sources.animals import parse_animal_lines
from kestrel.sources.tables import read_table

# DuckDB: animal lines split on commas (trailing empty fields dropped) and typed.
DUCK_ANIMALS = """
animals AS (
  SELECT line_no, f[1] AS name,
         CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[2]) AS INTEGER) END AS size,
         CASE WHEN regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS age,
         f[4] AS alias
  FROM (SELECT line_no, string_split(line, ',') AS f FROM animal_lines))
"""


def animals_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_animal_lines(read_table(spark, tables_dir, "animal_lines"))


def parse_csv_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Animal lines typed by the declared schema (name, size, age, alias)."""
    return animals_of(spark, tables_dir)


PARSE_CSV_SCHEMA_SQL = f"WITH {DUCK_ANIMALS} SELECT line_no, name, size, age, alias FROM animals"


def oldest_per_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one oldest animal per species (ties to the smallest line_no)."""
    aged = animals_of(spark, tables_dir).where(F.col("age").isNotNull())
    best = windows.best_row_per_group(aged, ["name"], [-F.col("age").cast("bigint"), F.col("line_no")])
    return best.select("name", "line_no", "size", "age", "alias")


OLDEST_PER_SPECIES_SQL = f"""
WITH {DUCK_ANIMALS}
SELECT name, line_no, size, age, alias FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY age DESC, line_no) AS rn
  FROM animals WHERE age IS NOT NULL) WHERE rn = 1
"""


def age_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank animals by age within each species: with gaps, without gaps and by position."""
    aged = animals_of(spark, tables_dir).where(F.col("age").isNotNull()).select("line_no", "name", "age")
    ranked = windows.rank_within_groups(
        aged, ["name"], "age", rank_col="age_rank", dense_rank_col="dense_rank", row_number_col="row_number"
    )
    return ranked.select("line_no", "name", "age", "age_rank", "dense_rank", "row_number")


# Lines of the animal file whose equal animals may be summed by one task.
LINES_PER_BUCKET = 100_000


def running_age_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running sums of age per species: by value range (ties share) and row by row.

    Each species is summed in parallel per age and range of lines, with the totals of what comes before
    added from a small table, so that not even one age of a species is sorted in one task.
    """
    aged = animals_of(spark, tables_dir).where(F.col("age").isNotNull())
    bucket = F.struct((-F.col("age").cast("bigint")).alias("age"), F.floor(F.col("line_no") / LINES_PER_BUCKET).alias("lines"))
    running = windows.running_totals(
        aged.withColumn("_bucket", bucket).withColumn("_age", F.col("age").cast("bigint")),
        ["name"],
        "_bucket",
        [F.col("_bucket"), F.col("line_no")],
        "_age",
        sum_col="row_sum",
        count_col="_rows",
        through_bucket_col="range_sum",
        through_field="age",
    )
    return running.select(
        "line_no",
        "name",
        "age",
        "range_sum",
        "row_sum",
        (F.col("row_sum") / F.col("_rows")).alias("row_avg"),
    )


RUNNING_AGE_SUMS_SQL = f"""
WITH {DUCK_ANIMALS}
SELECT line_no, name, age,
       sum(age) OVER (PARTITION BY name ORDER BY age DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS range_sum,
       sum(age) OVER (PARTITION BY name ORDER BY age DESC, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS row_sum,
       avg(age::DOUBLE) OVER (PARTITION BY name ORDER BY age DESC, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS row_avg
FROM animals WHERE age IS NOT NULL
"""
