"""Column helpers and line parsers on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kestrel.functions.dates import parse_invoice_ts
from kestrel.functions.strings import collapse_whitespace, split_keep_inner, trim_control
from kestrel.sources.kv import parse_kv_lines
from kestrel.sources.people import classify_person_lines, infer_json_schema, read_json_lines
from kestrel.sources.retail import parse_retail_csv


def jvm_split(s: str, sep: str) -> list[str]:
    """Model of splitting with trailing empty pieces removed (a lone empty string stays)."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="a ,\t", max_size=6), min_size=1, max_size=12))
def test_split_keep_inner_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("s"), " ")).collect()]
    assert got == [jvm_split(t, " ") for t in texts]


def test_split_keep_inner_edges(spark):
    rows = ["", "   ", " a  b ", "a,,b,,", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(split_keep_inner(F.col("s"), ",")).collect()]
    assert got == [[""], ["   "], [" a  b "], ["a", "", "b"], None]
    got = [r[0] for r in df.select(split_keep_inner(F.col("s"), " ")).collect()]
    assert got == [[""], [], ["", "a", "", "b"], ["a,,b,,"], None]


def test_trim_and_collapse(spark):
    df = spark.createDataFrame([("\t x y \u0001",), (" a ",), (" \t ",)], "s string")
    rows = df.select(trim_control(F.col("s")), collapse_whitespace(F.col("s"))).collect()
    assert [r[0] for r in rows] == ["x y", " a ", ""]
    assert [r[1] for r in rows] == ["x y \u0001", " a ", ""]


def test_invoice_time_parsing(spark):
    texts = ["1/4/2026 9:05", "12/31/2025 23:59", "2025-12-17 15:54:00", "13/1/2026 1:00", "2/30/2026 1:00", "1/4/2026 24:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_invoice_ts(F.col("s"))).collect()]
    assert got == [dt.datetime(2026, 1, 4, 9, 5), dt.datetime(2025, 12, 31, 23, 59), None, None, None, None, None]


def test_retail_csv_rules(spark):
    # Made-up landed CSV lines covering each validation rule.
    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    lines = [
        header,
        '1,A1,"SET OF 3, RED",6,1/2/2026 8:00,1.5,17850.0,United Kingdom',
        '2,A2,"SAY ""HI""",1,1/2/2026 8:00,2,,France\r',
        "3,A3,MUG,1O,1/2/2026 8:00,1.0,1,France",
        "4,A4,MUG,2,1/2/2026 8:00,$1.0,1,France",
        "5,A5,MUG,2,2026-01-02 08:00,1.0,1,France",
        "6,A6,MUG,2,1/2/2026 8:00,1.0,1.5,France",
        "7,A7,MUG,2,1/2/2026 8:00,1.0,1",
        "",
        "8,A8,,-3,1/2/2026 8:00,-0.5,,Eire",
    ]
    df = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in parse_retail_csv(df).collect()}
    assert set(rows) == {2, 3, 4, 5, 6, 7, 8, 10}
    assert rows[2]["reason"] is None and rows[2]["description"] == "SET OF 3, RED" and rows[2]["customer_id"] == 17850
    assert rows[3]["reason"] is None and rows[3]["description"] == 'SAY "HI"' and rows[3]["customer_id"] is None
    assert rows[3]["country"] == "France" and rows[3]["unit_price"] == 2.0
    assert "Quantity" in rows[4]["reason"]
    assert "UnitPrice" in rows[5]["reason"]
    assert "InvoiceDate" in rows[6]["reason"]
    assert "CustomerID" in rows[7]["reason"]
    assert "fields" in rows[8]["reason"]
    assert rows[10]["reason"] is None and rows[10]["description"] is None and rows[10]["quantity"] == -3


def test_person_line_classes(spark):
    # Made-up people lines for the test, with headers, blanks and bad ages.
    lines = ["Ann,30,chef", " Name , AGE ,role", "", "   ", "Bob, 41 ,nurse,extra", "Cy,x,baker", "Di,12", "Ed,99999999999,cook", "Fa,-7,a,,"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    rows = {r["line_no"]: r for r in classify_person_lines(df).collect()}
    assert [rows[i]["kind"] for i in range(len(lines))] == [
        "valid", "header", "blank", "blank", "valid", "invalid", "invalid", "invalid", "valid"
    ]
    assert (rows[4]["name"], rows[4]["age"], rows[4]["role"]) == ("Bob", 41, "nurse")
    assert rows[8]["age"] == -7 and rows[8]["role"] == "a"


def test_kv_lines(spark):
    # Made-up key/value lines for the test, including malformed keys.
    lines = ["1\u0001val_1", "x12\u0001v", "\u0001empty key", " 3\u0001v", "4 val_4", "5\u0001", "-6\u0001a\u0001b"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    got = [(r["key"], r["value"]) for r in parse_kv_lines(df).orderBy("line_no").collect()]
    assert got == [(1, "val_1"), (None, "v"), (None, "empty key"), (None, "v"), (None, None), (5, ""), (-6, "a\u0001b")]


def test_json_people_inference_and_corrupt_lines(spark):
    # Made-up JSON lines for the test; one is deliberately truncated.
    lines = ['{"name": "A\\u00e9", "age": 3, "tags": ["x"]}', '{"age": null, "address": {"town": "T", "zip": "1"}}', '{"name": "trunc', "", "[1, 2]"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    ddl = infer_json_schema(df)
    assert re.search(r"age: BIGINT", ddl)
    odd = spark.createDataFrame([(0, '{"a": [], "b": null, "c": 1.5}')], "line_no bigint, line string")
    assert infer_json_schema(odd) == "STRUCT<a: ARRAY<STRING>, b: STRING, c: DOUBLE>"
    rows = read_json_lines(df).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [0, 1]
    assert rows[0]["name"] == "Aé" and rows[1]["name"] is None and rows[1]["address"]["town"] == "T"


def test_conform_rejects_missing_columns(spark):
    from kestrel.sources.people import conform

    df = spark.createDataFrame([("a", 1)], "name string, age int")
    assert conform(df, "name string, age bigint").schema.simpleString() == "struct<name:string,age:bigint>"
    with pytest.raises(ValueError):
        conform(df, "name string, height int")


def test_hour_windows_ignore_the_session_time_zone(spark):
    from kestrel.functions.dates import hour_start, hours_between

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2026-03-08 02:30:00' AS a, timestamp_ntz'2026-03-08 05:30:00' AS b")
        row = df.select(hour_start(F.col("a")).alias("h"), hours_between(F.col("a"), F.col("b")).alias("d")).first()
        assert row["h"] == dt.datetime(2026, 3, 8, 2, 0) and row["d"] == 3.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def _csv_field(draw_text: str, quote: bool) -> str:
    return '"' + draw_text.replace('"', '""') + '"' if quote else draw_text


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(
                st.tuples(
                    st.sampled_from(["", "12", "-3", "1O", "3.5", "17850.0", "1/2/2026 8:05", "2026-01-02", "A, B", 'say "x"', "UK"]),
                    st.booleans(),
                ),
                min_size=6,
                max_size=10,
            ),
            st.booleans(),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_csv_parse_matches_python_csv(spark, records):
    import csv as pycsv

    # Made-up landed CSV lines for the test, with well-formed quoting and bad values.
    lines = []
    for fields, carriage_return in records:
        text = ",".join(_csv_field(t, q or ("," in t) or ('"' in t)) for t, q in fields)
        lines.append(text + ("\r" if carriage_return else ""))
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r["line_no"]: r for r in parse_retail_csv(df).collect()}
    for i, line in enumerate(lines):
        text = line[:-1] if line.endswith("\r") else line
        if text.strip(" \t") == "":
            assert i not in got
            continue
        fields = next(pycsv.reader([text]))
        row = got[i]
        assert (row["reason"] is None) == (
            len(fields) == 8
            and re.fullmatch(r"[+-]?[0-9]+", fields[3]) is not None
            and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", fields[5]) is not None
            and fields[4] == "1/2/2026 8:05"
            and (fields[6] == "" or re.fullmatch(r"[+-]?[0-9]{1,18}(\.0*)?", fields[6]) is not None)
        )
        if row["reason"] is None:
            assert row["invoice_no"] == fields[0] and row["stock_code"] == fields[1]
            assert row["description"] == (fields[2] or None) and row["country"] == fields[7]
