"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, one_of_each_group, to_target_mix, without_benchmarks


def test_documents_without_id_or_with_a_shared_id_are_kept(spark, tmp_path):
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(7)]
    ids = [None, None, 1, 1, 2, 3, None]
    rows = [*zip(ids, texts, strict=True), (9, texts[4]), (None, texts[4]), (None, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    spark.createDataFrame([(1, texts[6])], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id int, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    single = one_of_each_group(spark, docs, str(tmp_path))
    assert {tuple(r) for r in single.collect()} == set(zip(ids, texts, strict=True)) and single.count() == 7
    kept = to_target_mix(spark, without_benchmarks(spark, single, str(tmp_path)), str(tmp_path))
    assert sorted(r["text"] for r in kept.collect()) == sorted(texts[:6])


def test_all_stages_keep_odd_texts_and_columns_of_any_name(spark, tmp_path):
    rnd = random.Random(9)
    pools = {"en": [f"{a}the{b}" for a in "bcdf" for b in "xyz"], "de": [f"{a}ung{b}" for a in "ghkm" for b in "rst"]}
    texts = [(lang, " ".join(rnd.choices(pool, k=60))) for lang, pool in pools.items() for _ in range(15)]
    texts += [("en", " ".join(rnd.choices(pools["en"], k=60_000))), (None, " ".join(rnd.choices(pools["de"], k=60))), ("en", None), ("en", ""), ("de", texts[1][1])]
    rows = [(i, text, lang, "r", "s", 5, "f", "d") for i, (lang, text) in enumerate(texts)]
    names = "doc_id int, text string, lang string, row string, shard string, Slot int, found string, document string"
    documents = spark.createDataFrame(rows, names)
    spark.createDataFrame([(1, texts[2][1])], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id int, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs, want in ((documents, set(range(32)) - {2}), (documents.limit(0), set())):
        for name, stage in STAGES:
            before = docs.columns
            stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{len(want)}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{len(want)}/{name}")
            assert docs.columns == before or name == "sharding"
        assert docs.columns == [*before, "shard_", "slot_"]
        found = docs.collect()
        assert {r["doc_id"] for r in found} == want and all(tuple(r)[3:8] == ("r", "s", 5, "f", "d") for r in found)
