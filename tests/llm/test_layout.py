"""Sharding, neighbours and chat formatting on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm.chat import final_messages, read_turns, render_conversations, unescape
from kestrel.llm.neighbours import nearest_buckets, nearest_neighbours, probes_to_find
from kestrel.llm.sharding import shard_documents


def test_shards_are_even_though_one_text_fills_a_third(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "same text" if i % 3 == 0 else "word " * int(rng.integers(1, 40)), i) for i in range(3000)]
    rows += [(5, rows[5][1], 0), (None, None, 0), (9000, "", 0)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id int, text string, size int"), 8).toPandas()
    assert len(placed) == len(rows)
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert placed["size"].min() == 16
    assert shard_documents(spark.createDataFrame([], "doc_id int, text string"), 8).count() == 0


def test_copies_stay_together_while_a_shard_has_room(spark):
    rng = np.random.default_rng(8)
    # Ten texts of 0.6 shards each: eight shards can hold eight of them whole.
    rows = [(i, f"copy {i % 10} " + "word " * 18 if i < 3000 else "word " * int(rng.integers(1, 40))) for i in range(4000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), 8).toPandas()
    together = placed[placed["doc_id"] < 3000].groupby("text_crc32")["shard"].nunique()
    assert len(together) == 10 and (together == 1).sum() == 8
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == 4000 and sizes.max() < 1.02 * sizes.min()


def test_a_text_that_fills_most_of_a_shard_is_numbered_in_pieces(spark):
    rows = [(i, "same text" if i % 10 == 0 else f"word {i:04}") for i in range(8000)]
    frame = shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), 8)
    placed = frame.toPandas()
    copies = placed[placed["doc_id"] % 10 == 0]
    assert copies["shard"].nunique() == 1 and len(copies) == 800
    for _, shard in placed.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_neighbours_find_copies_in_order_and_most_true_ones(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None] * 24), (2080, [1.0])]
    frame = spark.createDataFrame([*rows, *[(i, v, "x") for i, v in odd]], "vec_id bigint, embedding array<double>, score string")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, block_rows=50).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 20))
    assert found[found["query_id"] == 0]["vec_id"].tolist()[:20] == list(range(100, 120))
    hits = 0
    for query, near in found.groupby("query_id"):
        near = near.sort_values("rank")
        scores = vectors @ vectors[query]
        assert np.allclose(near["score"], scores[near["vec_id"]], atol=1e-9) and len(near) == 20
        scores[query] = -np.inf
        hits += np.sum(near["score"] >= np.sort(scores)[-20] - 1e-9)
    assert hits / len(found) >= 0.9
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def _share_found(spark, vectors: list[np.ndarray], queries: range, **options: int) -> float:
    """The share of the 20 true nearest, or of all others of the same size, that the search finds."""
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest_neighbours(frame, F.col("vec_id").isin(list(queries)), **options).collect()}
    true = set()
    for q in queries:
        scores = sorted((-float(v @ vectors[q]), i) for i, v in enumerate(vectors) if i != q and len(v) == len(vectors[q]))
        true |= {(q, i) for _, i in scores[:20]}
    return len(found & true) / len(true)


def test_neighbours_beside_one_very_long_vector_and_one_of_another_size(spark):
    rng = np.random.default_rng(6)
    vectors = list(rng.normal(size=(1500, 24)))
    vectors[7] = vectors[7] * 1e6
    vectors[9] = np.ones(25)
    assert _share_found(spark, vectors, range(0, 1500, 20)) >= 0.9


def test_probes_to_find_a_row_match_the_order_of_buckets():
    rng = np.random.default_rng(9)
    queries, rows = rng.normal(size=(2, 30, 8))
    needed = probes_to_find(queries, rows, 1)
    for hashes in (1, 2):
        order = nearest_buckets(queries, 0, hashes, 16**hashes)
        own = nearest_buckets(rows, 0, hashes, 1)
        assert (np.argmax(order == own, axis=1) + 1).tolist() == needed[:, hashes - 1].tolist()
        assert all(len(set(buckets)) == 16**hashes for buckets in order.tolist())
        assert (nearest_buckets(queries, 0, hashes, 5) == order[:, :5]).all()


def test_neighbours_with_pairs_of_axes(spark):
    rng = np.random.default_rng(10)
    centres = rng.normal(size=(40, 24))
    vectors = [centres[i % 40] + 0.3 * rng.normal(size=24) for i in range(1600)]
    assert _share_found(spark, vectors, range(0, 1600, 20), send_rows=0) >= 0.9


def test_neighbours_of_a_small_table_are_complete(spark):
    rng = np.random.default_rng(7)
    assert _share_found(spark, list(rng.normal(size=(15, 64))), range(15)) == 1
    assert _share_found(spark, [v for v in np.eye(4) for _ in range(6)], range(24)) == 1


def test_event_log_folds_into_final_messages(spark):
    events = [
        ("a", 1, 1, "message", "user", "Hel"), ("a", 2, 1, "delta", None, "lo <|end|> \\p"),
        ("a", 3, 2, "delta", "assistant", "bad"), ("a", 4, 2, "regenerate", None, None), ("a", 5, 2, "delta", None, "Hi"),
        ("a", 6, 3, "message", "user", "typo"), ("a", 7, 4, "message", "assistant", "o|k\\"), ("a", 8, 3, "edit", None, "fixed"),
        ("b", 1, 1, "message", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id string, seq int, message_id int, kind string, role string, text string")
    rendered = render_conversations(final_messages(log))
    learnt = F.transform("loss_spans", lambda s: unescape(F.substr(F.col("formatted"), s["start"], s["length"])))
    got = {r["conv_id"]: r for r in rendered.select("conv_id", read_turns(F.col("formatted")).alias("turns"), learnt.alias("learnt")).collect()}
    assert [tuple(t) for t in got["a"]["turns"]] == [
        ("user", "Hello <|end|> \\p"), ("assistant", "Hi"), ("user", "fixed"), ("assistant", "o|k\\"),
    ]
    assert got["a"]["learnt"] == ["Hi", "o|k\\"]
    assert [tuple(t) for t in got["b"]["turns"]] == [("", "")] and got["b"]["learnt"] == []
    assert render_conversations(final_messages(log.limit(0))).count() == 0
