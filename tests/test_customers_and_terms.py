"""As-of matches, scores by rank, term weights and corrected reports, on rows that the tests make up."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.asof import latest_before, latest_fitting
from kestrel.operators.text import term_weights
from kestrel.operators.windows import rows_below, running_totals
from kestrel.plans import kv, people, retail
from kestrel.sinks.idempotent import arrow_uri
from kestrel.sources.people import infer_json_schema
from kestrel.sources.retail import RETAIL_LINE_SCHEMA


def _time(minutes: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1) + dt.timedelta(minutes=minutes)


def test_latest_earlier_row_matches_brute_force(spark):
    rnd = random.Random(1)
    asked = sorted({(rnd.randint(0, 3), _time(rnd.randint(0, 9000)), rnd.randint(1, 6)) for _ in range(300)})
    known = [(rnd.randint(0, 4), _time(rnd.randint(0, 9000)), rnd.randint(1, 9), rnd.choice("ab")) for _ in range(400)]
    left = spark.createDataFrame(asked, "key int, at timestamp_ntz, amount int")
    right = spark.createDataFrame(known, "key int, at timestamp_ntz, amount int, name string")

    def expected(least):
        return [max(((t, n) for k, t, a, n in known if k == key and t < at and a >= least(amount)), default=None) for key, at, amount in asked]

    for found, want in (
        (latest_before(left, right, ["key"], "at", ["name"]), expected(lambda amount: 0)),
        (latest_fitting(left, right, ["key"], "at", "amount", ["name"]), expected(lambda amount: amount)),
    ):
        got = {tuple(r)[:3]: r["match"] and tuple(r["match"]) for r in found.collect()}
        assert [got[row] for row in asked] == want


def test_rows_below_each_value(spark):
    values = [3, 3, 1, None, 7, 7, 7, 2] + list(range(100, 300))
    found = rows_below(spark.createDataFrame([(v,) for v in values], "v int"), "v").collect()
    low = [-1 if v is None else v for v in values]
    assert {r["value"]: (r["rows"], r["below"]) for r in found} == {
        v: (values.count(v), sum(x < (-1 if v is None else v) for x in low)) for v in values
    }


def test_one_value_is_summed_in_several_buckets(spark):
    rnd = random.Random(5)
    rows = [(n, rnd.choice([3, 3, 3, 1]), rnd.randint(1, 9)) for n in range(400)]
    frame = spark.createDataFrame(rows, "n int, rank int, amount int").withColumns(
        {"kind": F.lit("x"), "bucket": F.struct("rank", F.floor(F.col("n") / 50).alias("part"))}
    )
    found = running_totals(frame, ["kind"], "bucket", [F.col("bucket"), F.col("n")], "amount", through_bucket_col="through", through_field="rank")
    for r in found.collect():
        before = [a for n, rank, a in rows if (rank, n) <= (r["rank"], r["n"])]
        assert (r["running_sum"], r["running_count"]) == (sum(before), len(before))
        assert r["through"] == sum(a for _, rank, a in rows if rank <= r["rank"])


def test_term_weights_are_the_same_for_frequent_and_rare_words(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "c")]
    words, documents = spark.createDataFrame(rows, "doc int, word string"), spark.createDataFrame([(i,) for i in range(1, 5)], "doc int")
    want = {(1, "a"): (2, 2, 2 * math.log(2)), (1, "b"): (1, 1, math.log(4)), (2, "a"): (1, 2, math.log(2)), (3, "c"): (1, 1, math.log(4))}
    for share in (0.0, 0.3, 1.0):
        got = {(r["doc"], r["word"]): tuple(r)[2:] for r in term_weights(words, "doc", documents, share).collect()}
        assert got.keys() == want.keys() and all(got[key] == pytest.approx(want[key]) for key in want)


def _retail(spark, folder, rows: list[tuple]) -> str:
    """Made-up invoice lines: invoice, product, quantity, time text, price and customer."""
    full = [(i, code, "x", n, at, price, who, "France", _time(k)) for k, (i, code, n, at, price, who) in enumerate(rows)]
    spark.createDataFrame(full, RETAIL_LINE_SCHEMA).write.parquet(f"{folder}/retail_lines.parquet")
    return str(folder)


def test_invoice_value_counts_lines_with_another_date_form(spark, tmp_path):
    folder = _retail(spark, tmp_path, [
        ("1", "A", 2, "1/5/2026 9:00", 1.5, 7), ("1", "B", 1, "2026-01-05 09:00:00", 4.0, 7),
        ("2", "A", 1, "1/6/2026 9:00", 1.0, 7), ("3", "A", 1, "2026-01-07 09:00:00", 9.0, 7),
    ])
    got = {r["invoice_no"]: (r["invoice_value"], r["running_value"], r["running_avg"]) for r in retail.customer_running_spend(spark, folder).collect()}
    assert got == {"1": (7.0, 7.0, 7.0), "2": (1.0, 8.0, 4.0)}


def test_salary_is_null_without_any_salary_or_record(spark, tmp_path):
    for name, lines in (("none", ['{"name": "A"}']), ("empty", ["", "[1]"])):
        spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string").write.parquet(f"{tmp_path}/{name}/person_json.parquet")
        assert people.average_salary(spark, f"{tmp_path}/{name}").collect() == [(None,)]
        assert people.json_read(spark, f"{tmp_path}/{name}").count() == (name == "none")


def test_field_names_survive_schema_inference(spark):
    line = '{"VOIDED": 1, "a: VOID": null, "OBJECT": {"VOID": 2.5}, "x": []}'
    found = infer_json_schema(spark.createDataFrame([(line,)], "line string"))
    assert found == "STRUCT<OBJECT: STRUCT<VOID: DOUBLE>, VOIDED: BIGINT, `a: VOID`: STRING, x: ARRAY<STRING>>"


def test_text_table_shows_key_and_value(spark):
    lines = ["1\u0001a\u0001b", "x\u0001v", "+5\u0001", "6", "1\u0001a\u0001b"]
    frame = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    table = kv.catalog.table_name(spark, "kv_text_shown", "made up")
    for _ in range(2):
        stored = kv.load_text_table(spark, table, frame, "file")
    assert spark.table(table).dtypes == [("key", "int"), ("value", "string")]
    want = [(1, "a\u0001b"), (None, "v"), (5, ""), (6, None), (1, "a\u0001b")]
    assert sorted(map(str, map(tuple, spark.table(table).collect()))) == sorted(map(str, want))
    assert sorted(r["line"] for r in stored.select(F.col("line")).collect()) == sorted(lines)


def test_sink_addresses():
    assert [arrow_uri(x) for x in ("s3a://b/x", "s3://b/x", "file:///s3a://x")] == ["s3://b/x", "s3://b/x", "file:///s3a://x"]
