"""Plan shape: filters and column pruning reach the Parquet scan, aggregates are partial."""

from __future__ import annotations

from kestrel.plans import retail, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_lookup_pushes_filter_and_prunes_columns(spark, sf001):
    plan = _plan(retail.customer_lookup(spark, sf001))
    assert "PushedFilters: [IsNotNull(customer_id), EqualTo(customer_id,17850)]" in plan
    assert "ReadSchema: struct<invoice_no:string,stock_code:string" in plan
    assert "description" not in plan and "received_at" not in plan


def test_word_count_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    assert "partial_count" in plan
    assert "ReadSchema: struct<line:string>" in plan


def test_dedup_lines_combines_copies_map_side(spark, sf001):
    plan = _plan(retail.dedup_lines(spark, sf001))
    assert "partial_min(received_at" in plan


def test_max_quantity_ties_broadcasts_one_value(spark, sf001):
    plan = _plan(retail.max_quantity_ties(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastNestedLoopJoin" in plan


def test_top_products_limits_ranks_before_shuffle(spark, sf001):
    plan = retail.top_products_per_country(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan
