"""Key/value jobs over ``kv_lines`` (line_no, line: key U+0001 value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel import catalog, sinks
from kestrel.operators.joins import join_by_key
from kestrel.session import scratch_path
from kestrel.sources.kv import parse_kv_lines
from kestrel.sources.tables import read_table

# DuckDB: key/value lines split at the first U+0001.
DUCK_KV = """
kv AS (
  SELECT line_no,
         CASE WHEN regexp_matches(kt, '^[+-]?[0-9]+$') THEN TRY_CAST(kt AS INTEGER) END AS key, value
  FROM (SELECT line_no,
               CASE WHEN strpos(line, chr(1)) > 0 THEN substring(line, 1, strpos(line, chr(1)) - 1) ELSE line END AS kt,
               CASE WHEN strpos(line, chr(1)) > 0 THEN substring(line, strpos(line, chr(1)) + 1) END AS value
        FROM kv_lines))
"""


def kv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed key/value rows with their line numbers."""
    return parse_kv_lines(read_table(spark, tables_dir, "kv_lines"))


def load_kv_table(spark: SparkSession, table: str, lines: DataFrame, source: str) -> int:
    """Create the key/value table if absent and load one file's lines into it.

    ``table`` shows the columns key and value of a stored table ``<table>_loads``
    with one partition per file. Loading a file again replaces its partition, so
    reruns and restarts add nothing twice. Returns the table's row count.
    """
    catalog.create_table_if_absent(spark, f"{table}_loads", "key INT, value STRING, source STRING", ["source"])
    catalog.replace_partition(parse_kv_lines(lines, keep=()), f"{table}_loads", {"source": source})
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT key, value FROM {table}_loads")
    return spark.table(table).count()


# Key and value of a stored line, by the rules of ``parse_kv_lines``.
_TEXT_TABLE_COLUMNS = """
    CASE WHEN split_part(line, '\\u0001', 1) RLIKE '^[+-]?[0-9]+\\\\z' THEN try_cast(split_part(line, '\\u0001', 1) AS INT) END AS key,
    CASE WHEN contains(line, '\\u0001') THEN substr(line, instr(line, '\\u0001') + 1) END AS value
"""


def load_text_table(spark: SparkSession, table: str, lines: DataFrame, source: str) -> DataFrame:
    """Append a file's lines to the key/value table ``table``, created if absent, and return the stored lines.

    ``table`` shows the columns key and value. It reads them from ``<table>_lines``, whose text files hold
    every line unchanged, U+0001 between key and value. A repeated load of the same file replaces its lines.
    """
    stored = f"{table}_lines"
    catalog.create_table_if_absent(spark, stored, "line STRING, source STRING", ["source"], stored_as="text")
    catalog.replace_partition(lines.select("line"), stored, {"source": source})
    spark.sql(f"CREATE VIEW IF NOT EXISTS {table} AS SELECT {_TEXT_TABLE_COLUMNS} FROM {stored}")
    return spark.sql(f"SELECT line, {_TEXT_TABLE_COLUMNS} FROM {stored}")


def text_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value file kept as a table of text files: each stored line with the key and value that the table shows."""
    table = catalog.table_name(spark, "kv_text", tables_dir)
    return load_text_table(spark, table, read_table(spark, tables_dir, "kv_lines"), "kv_lines")


TEXT_TABLE_SQL = f"WITH {DUCK_KV} SELECT line, key, value FROM kv JOIN kv_lines USING (line_no)"


def loaded_table(spark: SparkSession, tables_dir: str) -> str:
    """Name of the key/value table after loading this folder's key/value file."""
    table = catalog.table_name(spark, "kv_records", tables_dir)
    load_kv_table(spark, table, read_table(spark, tables_dir, "kv_lines"), "kv_lines")
    return table


def table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content of the key/value table after one load of the file."""
    return spark.table(loaded_table(spark, tables_dir)).select("key", "value")


TABLE_LOAD_SQL = f"WITH {DUCK_KV} SELECT key, value FROM kv"


def small_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the loaded table with key below 10, ordered by key."""
    table = spark.table(loaded_table(spark, tables_dir))
    return table.where(F.col("key") < 10).select("key", "value").orderBy("key")


SMALL_KEYS_SQL = f"WITH {DUCK_KV} SELECT key, value FROM kv WHERE key < 10 ORDER BY key"


def join_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL join of an in-memory record view (keys 1..100) with the stored table."""
    records = spark.range(1, 101).select(
        F.col("id").cast("int").alias("key"), F.concat(F.lit("val_"), F.col("id")).alias("record_value")
    )
    records.createOrReplaceTempView("kv_join_records_view")
    table = loaded_table(spark, tables_dir)
    return spark.sql(
        f"SELECT r.key, r.record_value, s.value FROM kv_join_records_view r JOIN {table} s ON r.key = s.key"
    )


JOIN_RECORDS_SQL = f"""
WITH {DUCK_KV}
SELECT r.key, 'val_' || r.key AS record_value, kv.value FROM range(1, 101) r(key) JOIN kv ON r.key = kv.key
"""


def partitioned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/value rows saved as a table partitioned by key (partitions from the data)."""
    name = catalog.table_name(spark, "kv_by_key", tables_dir)
    catalog.save_partitioned(kv_rows(spark, tables_dir).select("value", "key"), name, ["key"])
    return spark.table(name)


PARTITIONED_TABLE_SQL = f"WITH {DUCK_KV} SELECT value, key FROM kv"


def managed_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Managed Parquet table created if absent and overwritten with the key/value rows."""
    name = catalog.table_name(spark, "kv_managed", tables_dir)
    catalog.create_table_if_absent(spark, name, "key INT, value STRING")
    catalog.overwrite_table(kv_rows(spark, tables_dir).select("key", "value"), name)
    return spark.table(name)


def external_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """External table declared over Parquet files of the distinct keys, read back."""
    folder = scratch_path(spark, "kv-keys")
    keys = kv_rows(spark, tables_dir).where(F.col("key").isNotNull()).select("key").distinct()
    sinks.write_parquet(keys, folder)
    name = catalog.table_name(spark, "kv_keys_external", tables_dir)
    return catalog.register_external(spark, name, folder, StructType.fromDDL("key int"))


EXTERNAL_TABLE_SQL = f"WITH {DUCK_KV} SELECT DISTINCT key FROM kv WHERE key IS NOT NULL"


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All values of each key (NULL key included) as one sorted list, NULLs first.

    Values are wrapped in structs so NULL values survive ``collect_list``;
    partial lists are built map-side. One key's list is one row, so a key's
    values must fit in a task's memory.
    """
    rows = kv_rows(spark, tables_dir)
    grouped = rows.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("value"))).alias("_v"))
    return grouped.select(
        "key",
        F.transform("_v", lambda s: s["value"]).alias("values"),
        F.size("_v").cast("bigint").alias("value_count"),
    )


GROUP_BY_KEY_SQL = f"""
WITH {DUCK_KV}
SELECT key, list_sort(list(value), 'ASC', 'NULLS FIRST') AS values, count(*) AS value_count
FROM kv GROUP BY key
"""


def count_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact (key, value) pair, with the rows of the pair's key."""
    pairs = kv_rows(spark, tables_dir).groupBy("key", "value").agg(F.count(F.lit(1)).alias("pair_count"))
    keys = pairs.groupBy("key").agg(F.sum("pair_count").cast("bigint").alias("key_count"))
    return join_by_key(pairs, keys, ["key"]).select("key", "value", "pair_count", "key_count")


COUNT_BY_KEY_SQL = f"""
WITH {DUCK_KV}
SELECT key, value, pair_count, sum(pair_count) OVER (PARTITION BY key)::BIGINT AS key_count
FROM (SELECT key, value, count(*) AS pair_count FROM kv GROUP BY key, value)
"""


def concat_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's values joined with 'A' in file order, and folded from the seed 'M'."""
    rows = kv_rows(spark, tables_dir).where(F.col("key").isNotNull() & F.col("value").isNotNull())
    ordered = rows.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "value"))).alias("_v")
    )
    values = F.transform("_v", lambda s: s["value"])
    return ordered.select(
        "key",
        F.array_join(values, "A").alias("concatenated"),
        F.concat(F.lit("M"), F.array_join(values, "")).alias("folded"),
    )


CONCAT_BY_KEY_SQL = f"""
WITH {DUCK_KV}
SELECT key, string_agg(value, 'A' ORDER BY line_no) AS concatenated,
       'M' || string_agg(value, '' ORDER BY line_no) AS folded
FROM kv WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""
