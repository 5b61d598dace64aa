"""Expected values written by hand, so that a query and its SQL cannot share a fault."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.functions.strings import to_int_strict
from kestrel.operators.components import connected_components
from kestrel.operators.text import letter_counts
from kestrel.plans import graph, people, retail
from kestrel.sources.animals import parse_animal_lines
from kestrel.sources.retail import parse_retail_csv
from tests.compare import check_against_sql


def test_empty_lines_have_no_letters(spark):
    lines = spark.createDataFrame([("",), ("Ab a",), (" ",)], "line string")
    assert {r["letter"]: r["count"] for r in letter_counts(lines).collect()} == {"a": 2, "b": 1}


@pytest.mark.parametrize(
    ("fields", "stock_code", "description"),
    [
        (',A1,x,1,1/2/2026 3:04,1.5,,France', "A1", "x"),
        ('7,A1,"abc"def,1,1/2/2026 3:04,1.5,,France', "A1", '"abc"def'),
        ('7,A1,ab"c,d"e,1,1/2/2026 3:04,1.5,,France', "A1", 'ab"c,d"e'),
        ('7,A1,"say ""hi"", you",1,1/2/2026 3:04,1.5,,France', "A1", 'say "hi", you'),
        ('7,A1,"' + "x," * 200_000 + '",1,1/2/2026 3:04,1.5,,France', "A1", "x," * 200_000),
    ],
)
def test_csv_fields(spark, fields, stock_code, description):
    # Made-up lines for the test.
    row = parse_retail_csv(spark.createDataFrame([("f", 2, fields)], "file_name string, line_no bigint, line string")).first()
    assert (row["reason"], row["stock_code"], row["description"], row["country"]) == (None, stock_code, description, "France")


def test_csv_customer_ids_and_line_ends(spark):
    line = "7,A1,x,1,1/2/2026 3:04,1.5,{},France{}"
    given = [line.format("1000000000000000001", "\r"), line.format("99999999999999999999", ""), line.format("17850.0", "\r\r")]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(given)], "file_name string, line_no bigint, line string")
    rows = parse_retail_csv(lines).orderBy("line_no").collect()
    assert [r["customer_id"] for r in rows] == [1000000000000000001, None, 17850]
    assert [r["reason"] is None for r in rows] == [True, False, True]
    assert rows[2]["country"] == "France\r"


def test_numbers_end_where_the_text_ends(spark):
    rows = spark.createDataFrame([("12",), ("12\n",)], "t string").select(to_int_strict(F.col("t")).alias("n")).collect()
    assert [r["n"] for r in rows] == [12, None]


def test_animal_fields_are_kept_as_written(spark):
    row = parse_animal_lines(spark.createDataFrame([(1, "cat,1,2,")], "line_no bigint, line string")).first()
    assert (row["name"], row["size"], row["age"], row["alias"]) == ("cat", 1, 2, "")


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(8, 40)]
    links = spark.createDataFrame([*chain, *star, (3, 3), (None, 5), (101, 100)], "a int, b int")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 40)}, 3: 3}
    assert connected_components(links.limit(0)).count() == 0


def test_basket_pairs_match_sql(spark, sf001):
    check_against_sql(retail.basket_pairs(spark, sf001), sf001, retail.BASKET_PAIRS_SQL, label="basket_pairs")


def test_components_cover_the_graph(spark, sf001):
    parts = graph.components(spark, sf001)
    assert parts.count() == graph.degree_stats(spark, sf001).count()
    assert parts.where("component > vertex").count() == 0


def test_people_records_and_outliers(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/person_lines.parquet")
    assert people.records_by_name(spark, sf001).agg(F.sum("record_count")).first()[0] == lines.count()
    outliers = people.age_outliers(spark, sf001)
    assert outliers.where("age between 0 and 100").count() == 0
    assert outliers.count() == people.people_of(spark, sf001).where("age < 0 or age > 100").count()


def test_reports_share_one_cached_copy(spark, sf001):
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before = stored().size()
    with retail.purchase_reports(retail.lines_of(spark, sf001)) as reports:
        for report in reports:
            assert "InMemoryTableScan" in report._jdf.queryExecution().executedPlan().toString()
        assert reports.pair_counts.count() and stored().size() > before
    assert stored().size() == before
