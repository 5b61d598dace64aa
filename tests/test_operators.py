"""Operators checked against brute-force Python models on rows built here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph, joins, layout, windows
from kestrel.operators.udaf import mean_aggregate


def _rank_model(rows):
    """rank, dense rank and max per group of (group, value) rows, by brute force."""
    groups = defaultdict(list)
    for g, v in rows:
        groups[g].append(v)
    out = {}
    for g, values in groups.items():
        distinct = sorted(set(values), reverse=True)
        for v in values:
            out[(g, v)] = (1 + sum(1 for x in values if x > v), 1 + distinct.index(v), max(values))
    return out, groups


@pytest.mark.parametrize("slices", [1, 4])
@pytest.mark.parametrize("partitions", [1, 5])
def test_rank_within_groups_matches_brute_force(spark, partitions, slices):
    rnd = random.Random(3)
    # One hot group holding most rows, a NULL group key, many ties.
    rows = [("hot", rnd.randint(-3, 6)) for _ in range(400)]
    rows += [(None, rnd.randint(0, 3)) for _ in range(30)]
    rows += [(f"g{i % 7}", rnd.randint(0, 4)) for i in range(70)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(partitions)
    ranked = windows.rank_within_groups(df, ["g"], "v", best_col="best", slices=slices).collect()
    model, groups = _rank_model(rows)
    numbers = defaultdict(list)
    for r in ranked:
        assert (r["rank"], r["dense_rank"], r["best"]) == model[(r["g"], r["v"])]
        numbers[r["g"]].append((r["row_number"], r["v"]))
    for g, pairs in numbers.items():
        pairs.sort()
        assert [n for n, _ in pairs] == list(range(1, len(groups[g]) + 1))
        values = [v for _, v in pairs]
        assert values == sorted(values, reverse=True)


def test_best_row_and_ties(spark):
    rows = [("a", 3, 1), ("a", 5, 2), ("a", 5, 3), (None, 1, 4), (None, 2, 5)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    best = {r["g"]: r["id"] for r in windows.best_row_per_group(df, ["g"], [-F.col("v"), F.col("id")]).collect()}
    assert best == {"a": 2, None: 5}
    ties = sorted(r["id"] for r in windows.ties_for_best(df, ["g"], "v").collect())
    assert ties == [2, 3, 5]
    assert sorted(r["id"] for r in windows.ties_for_best(df, [], "v").collect()) == [2, 3]


def _pagerank_model(edges, rounds, d=0.85):
    out = defaultdict(list)
    for s, t in set(edges):
        out[s].append(t)
    ranks = {v: 1.0 for v in out}
    for _ in range(rounds):
        got = defaultdict(float)
        for v, r in ranks.items():
            for t in out.get(v, []):
                got[t] += r / len(out[v])
        ranks = {v: (1 - d) + d * s for v, s in got.items()}
    return ranks


@pytest.mark.parametrize("rounds", [1, 3, 6])
def test_pagerank_matches_model(spark, rounds):
    edges = [("1", "2"), ("2", "1"), ("1", "3"), ("3", "4"), ("4", "4"), ("5", "3"), ("1", "2"), ("6", "7")]
    df = spark.createDataFrame(edges, "src string, dst string").distinct()
    got = {r["vertex"]: r["rank"] for r in graph.pagerank(df, rounds=rounds, checkpoint_every=2).collect()}
    want = _pagerank_model(edges, rounds)
    assert got.keys() == want.keys()
    for v in want:
        assert got[v] == pytest.approx(want[v])


def _closure_model(edges):
    pairs = set(edges)
    while True:
        new = {(a, d) for a, b in pairs for c, d in pairs if b == c} - pairs
        if not new:
            return pairs
        pairs |= new


def test_transitive_closure_matches_model(spark):
    rnd = random.Random(5)
    edges = [(str(rnd.randint(0, 12)), str(rnd.randint(0, 12))) for _ in range(25)] + [("a", "a"), ("x", "y")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {(r["src"], r["dst"]) for r in graph.transitive_closure(df).collect()}
    assert got == _closure_model(edges)


def test_transitive_closure_refuses_partial_result(spark):
    chain = [(str(i), str(i + 1)) for i in range(6)]
    with pytest.raises(graph.ClosureLimitExceeded):
        graph.transitive_closure(spark.createDataFrame(chain, "src string, dst string"), max_rounds=2)


def test_edge_line_parsing(spark):
    # Made-up edge-list lines for the test, with comments and malformed lines.
    lines = ["1 2", " 3\t\t4  ", "", "# c", "5", "6 7 8", "1 2"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_no bigint, line string")
    parsed = graph.parse_edge_lines(df)
    assert sorted(tuple(r) for r in graph.distinct_edges(parsed).collect()) == [("1", "2"), ("3", "4"), ("6", "7")]
    skipped = {r["skip_reason"]: r["lines"] for r in graph.skipped_line_counts(parsed).collect()}
    assert skipped == {"blank": 1, "comment": 1, "too_few_fields": 1}


def test_cogroup_keeps_null_values_and_missing_sides(spark):
    left = spark.createDataFrame([("a", 2), ("a", 1), (None, 5)], "k string, x int")
    right = spark.createDataFrame([("a", None), ("a", "z"), ("b", "y")], "k string, y string")
    got = {r["k"]: (r["xs"], r["ys"]) for r in joins.cogroup(left, right, ["k"], "x", "y", left_name="xs", right_name="ys").collect()}
    assert got == {"a": ([1, 2], [None, "z"]), None: ([5], []), "b": ([], ["y"])}


def test_join_by_key_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("a", 20), ("b", 30)], "k string, y int")
    got = {(r["k"], r["x"], r["y"]) for r in joins.join_by_key(left, right, ["k"]).collect()}
    assert got == {(None, 1, 10), ("a", 2, 20)}


def test_mean_aggregate_does_not_depend_on_partitioning(spark):
    values = [(float(i) if i % 4 else None,) for i in range(1, 200)]
    df = spark.createDataFrame(values, "v double")
    want = sum(v for (v,) in values if v is not None) / sum(1 for (v,) in values if v is not None)
    for n in (1, 7):
        got = mean_aggregate().apply(df.repartition(n), [], ["v"], "m").collect()
        assert len(got) == 1 and got[0]["m"] == pytest.approx(want)
    empty = mean_aggregate().apply(df.where("v > 1e9"), [], ["v"], "m").collect()
    assert [r["m"] for r in empty] == [None]


def test_mean_aggregate_by_key(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), (None, 5.0), ("b", None)], "k string, v double")
    got = {r["k"]: r["m"] for r in mean_aggregate().apply(df.repartition(3), ["k"], ["v"], "m").collect()}
    assert got == {"a": 2.0, None: 5.0, "b": None}


def test_cluster_balance_compact(spark):
    df = spark.createDataFrame([(i % 13 if i % 5 else None, i) for i in range(1000)], "k int, v int")
    clustered = layout.with_partition_index(layout.cluster_by(df, 8, ["k"]))
    per_key = clustered.groupBy("k").agg(F.countDistinct("partition_index").alias("parts")).collect()
    assert all(r["parts"] == 1 for r in per_key)
    sizes = [r["rows"] for r in layout.partition_profile(layout.balance(df, 8)).collect()]
    assert len(sizes) == 8 and max(sizes) <= 2 * min(sizes)
    compacted = layout.compact(df.repartition(16), 4)
    assert compacted.rdd.getNumPartitions() <= 4
    plan = compacted._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce 4" in plan and "RoundRobinPartitioning(4)" not in plan


def test_cluster_by_shares_a_frequent_key_between_writers(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    df = spark.range(40000, numPartitions=8).selectExpr("if(id % 4 = 0, id % 100, null) k", "uuid() v").localCheckpoint()
    spark.conf.set(name, "100kb")
    try:
        clustered = layout.cluster_by(df, 16, ["k"])
    finally:
        spark.conf.set(name, before)
    assert clustered.rdd.getNumPartitions() == 16 and clustered.columns == df.schema.names == ["k", "v"]
    tagged = layout.with_partition_index(clustered).withColumn("file", F.input_file_name())
    per_key = tagged.groupBy("k").agg(F.countDistinct("partition_index").alias("parts"), F.countDistinct("file").alias("files"))
    found = {r["k"]: (r["parts"], r["files"]) for r in per_key.collect()}
    assert len(found) == 26 and all(parts == 1 for parts, _ in found.values())
    assert found[None][1] > 1
    assert clustered.exceptAll(df).count() == 0 and clustered.count() == 40000
    assert layout.cluster_by(df.where("k < 0"), 4, ["k"]).collect() == []


def test_sort_within_partitions_has_no_global_exchange(spark, sf001):
    from kestrel.plans import retail

    plan = retail.sorted_by_customer(spark, sf001, total=False)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    total = retail.sorted_by_customer(spark, sf001, total=True)
    keys = [(r["customer_id"], r["received_at"]) for r in total.select("customer_id", "received_at").collect()]
    assert keys == sorted(keys, key=lambda k: (k[0] is not None, k[0] or 0, k[1]))


@pytest.mark.parametrize("partitions", [1, 6])
def test_running_totals_match_brute_force(spark, partitions):
    rnd = random.Random(9)
    # A hot group spread over many buckets, a NULL group, ties inside buckets.
    rows = [("hot", rnd.randint(0, 9), i, rnd.randint(-5, 20)) for i in range(300)]
    rows += [(None, rnd.randint(0, 2), 1000 + i, rnd.randint(0, 5)) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, b int, seq int, v int").repartition(partitions)
    got = windows.running_totals(
        df, ["g"], "b", [F.col("b"), F.col("seq")], "v", through_bucket_col="through"
    ).collect()
    by_group = defaultdict(list)
    for g, b, seq, v in rows:
        by_group[g].append((b, seq, v))
    want = {}
    for g, items in by_group.items():
        items.sort()
        total = 0
        for n, (b, seq, v) in enumerate(items, start=1):
            total += v
            through = sum(x[2] for x in items if x[0] <= b)
            want[(g, seq)] = (total, n, through)
    assert len(got) == len(rows)
    for r in got:
        assert (r["running_sum"], r["running_count"], r["through"]) == want[(r["g"], r["seq"])]


def test_native_aggregate_integer_mean(spark):
    from kestrel.operators.udaf import NativeAggregate

    mean = NativeAggregate(
        state={"s": F.sum("v"), "n": F.count("v")},
        finish=lambda c: F.when(c["n"] > 0, F.expr("s div n")),
    )
    df = spark.createDataFrame([("a", -7), ("a", 0), ("b", 5), ("c", None)], "k string, v int")
    got = {r["k"]: r["m"] for r in mean.apply(df, ["k"], "m").collect()}
    assert got == {"a": -3, "b": 5, "c": None}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_word_counts_do_not_depend_on_partitioning(spark, partitions):
    from kestrel.operators import text as text_ops

    # Made-up lines for the test: repeated words, empty lines, tabs and trailing spaces.
    lines = ["a b  c", "", "A a\tb ", "   ", "x"] * 7
    df = spark.createDataFrame([(line,) for line in lines], "line string").repartition(partitions)
    got = {r["word"]: r["count"] for r in text_ops.word_counts(df).collect()}
    want = Counter()
    for line in lines:
        parts = [""] if line == "" else line.split(" ")
        while line != "" and parts and parts[-1] == "":
            parts.pop()
        want.update(parts)
    assert got == dict(want)


def test_quantity_fold_seed_rules(spark, sf001):
    from kestrel.plans import retail

    once = retail.quantity_reduce(spark, sf001).first()
    sliced = retail.quantity_reduce(spark, sf001, slices=3).first()
    assert once["folded_total"] == once["total_quantity"] + 10 == once["aggregated_total"]
    assert sliced["folded_total"] == sliced["total_quantity"] + 40


def test_purchase_ranking_in_small_chunks_matches_sql(spark, sf001):
    from kestrel.plans import retail
    from tests.compare import check_against_sql

    known = retail.known_purchase_days(retail.lines_of(spark, sf001)).repartition(4)
    ranked = retail.rank_purchases(known, chunk_rows=3)
    check_against_sql(ranked, sf001, retail.PURCHASE_RANKING_SQL, label="small chunks")
