"""Writers, catalog tables, the idempotent sink and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.types import StructType

from kestrel import catalog, sinks
from kestrel.plans import kv, text
from kestrel.session import scratch_path
from kestrel.sinks.idempotent import write_partitions_once
from kestrel.sources.people import corrupt_json_lines, json_records, parse_json_lines
from kestrel.streaming import words
from tests.compare import assert_same_bag, duck_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_text_writer_refuses_existing_folder(spark):
    folder = scratch_path(spark, "t")
    df = spark.createDataFrame([("a",), ("",)], "line string")
    sinks.write_text(df, folder, "line")
    with pytest.raises(Exception):
        sinks.write_text(df, folder, "line")
    sinks.write_text(df.limit(1), folder, "line", overwrite=True)
    assert spark.read.text(folder).count() == 1


def test_kv_loads_are_idempotent_and_append_other_files(spark):
    name = catalog.table_name(spark, "kv_test_load", "unit")
    one = spark.createDataFrame([(1, "1\u0001a"), (2, "2\u0001b")], "line_no bigint, line string")
    two = spark.createDataFrame([(1, "3\u0001c")], "line_no bigint, line string")
    assert kv.load_kv_table(spark, name, one, "one") == 2
    assert kv.load_kv_table(spark, name, one, "one") == 2
    assert kv.load_kv_table(spark, name, two, "two") == 3


def test_external_table_rejects_missing_columns(spark):
    folder = scratch_path(spark, "ext")
    spark.createDataFrame([(1,)], "key int").write.parquet(folder)
    name = catalog.table_name(spark, "ext_test", folder)
    assert catalog.register_external(spark, name, folder, StructType.fromDDL("key int")).count() == 1
    with pytest.raises(ValueError):
        catalog.register_external(spark, name, folder, StructType.fromDDL("key int, other string"))
    spark.sql(f"DROP TABLE {name}")
    assert spark.read.parquet(folder).count() == 1


def test_foreach_sink_refuses_a_folder_with_other_parts(spark):
    df = spark.range(1000).repartition(4)
    folder = scratch_path(spark, "sink")
    assert write_partitions_once(df, folder) == 1000
    with pytest.raises(FileExistsError):
        write_partitions_once(df.repartition(2), folder)
    assert sorted(r["id"] for r in spark.read.parquet(folder).collect()) == list(range(1000))


def test_bucketed_tables_have_few_files_and_keep_earlier_results(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/retail_lines.parquet")
    name = catalog.table_name(spark, "bucket_files", sf001)
    found = []
    for tasks in (1, 8):
        catalog.save_bucketed(lines.repartition(tasks), name, 16, ["customer_id"], partition_by=["country"])
        found.append(spark.table(name))
    files = [len(table.inputFiles()) for table in found]
    assert files[1] <= files[0] * 1.1 and found[0].count() == found[1].count() == lines.count()


def test_json_lines_of_every_kind(spark):
    """Made-up lines: a repeated field, text after escapes, and what is not one complete object."""
    texts = ['{"a": 1, "a": 2}', ' {"a": 3, "b": "\\u00e9"}', '{"a": 4', "", None, "[1]", '[{"a": 5}]', '"a"', "{}"]
    lines = spark.createDataFrame(list(enumerate(texts)), "line_no bigint, line string")
    parsed = parse_json_lines(lines)
    assert {tuple(r) for r in json_records(parsed).collect()} == {(0, 2, None), (1, 3, "é"), (8, None, None)}
    assert {r["line_no"] for r in corrupt_json_lines(parsed).collect()} == {2, 3, 4, 5, 6, 7}


def test_roundtrip_audit_agrees(spark, sf001):
    row = text.roundtrip_audit(spark, sf001).first()
    assert row["agree"] and row["source_tokens"] == row["stored_tokens"] > 0


def _land(spark, df, folder, order, files):
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    df.repartitionByRange(files, *order).sortWithinPartitions(*order).write.parquet(folder)
    parts = sorted(p for p in os.listdir(local) if p.startswith("part-"))
    for i, p in enumerate(parts):
        os.utime(os.path.join(local, p), (1_700_000_000 + i, 1_700_000_000 + i))
    return [os.path.join(local, p) for p in parts]


def test_word_count_stream_equals_batch(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    source = scratch_path(spark, "text-landing")
    _land(spark, lines, source, ["doc_id", "line_no"], 3)
    counts = words.word_count_stream(spark, source, scratch_path(spark, "wc"), scratch_path(spark, "wc-ckpt"), files_per_batch=1)
    assert_same_bag(counts.collect(), duck_rows(sf001, text.WORD_COUNT_NORMALIZED_SQL), label="stream words")


def test_small_keys_come_sorted(spark, sf001):
    keys = [r["key"] for r in kv.small_keys(spark, sf001).collect()]
    assert keys and keys == sorted(keys) and max(keys) < 10


def test_command_line_runner_writes_the_job_result(spark, sf001):
    from kestrel.__main__ import main

    out = scratch_path(spark, "cli")
    main(["text.token_total", sf001, out])
    assert spark.read.parquet(out).first()["tokens"] == text.token_total(spark, sf001).first()["tokens"]
    with pytest.raises(Exception):
        main(["text.token_total", sf001, out])
