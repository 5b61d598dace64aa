"""Language, toxicity and mixing on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm.languages import fit_languages, language_column
from kestrel.llm.mixing import _rates, fit_steps, mixing_rates
from kestrel.llm.toxicity import fit_toxicity, toxicity_column

WORDS = {
    "en": "the house and that with their through which would should water people".split(),
    "de": "und der nicht haben werden schule straße können über zwischen wasser leute".split(),
}
ODD = [(900, None), (901, ""), (902, "123 !!! ..."), (903, "the water " * 60_000)]


def _sentence(rnd: random.Random, lang: str, words: int = 12) -> str:
    return " ".join(rnd.choice(WORDS[lang]) for _ in range(words))


def test_languages_on_held_out_text(spark):
    rnd = random.Random(1)
    rows = [(i, _sentence(rnd, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(500, None, "en"), (501, "the water", None)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"), "doc_id", "text", "lang")
    fresh = [(i, _sentence(rnd, lang), lang) for i, lang in enumerate(["en", "de"] * 20)]
    asked = spark.createDataFrame([*fresh, *[(i, t, None) for i, t in ODD]], "doc_id int, text string, lang string")
    found = {r["doc_id"]: r["found"] for r in asked.select("doc_id", language_column(model, F.col("text")).alias("found")).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in fresh)
    assert [found[i]["lang"] for i, _ in ODD] == ["und", "und", "und", "en"]
    assert all(0 <= f["score"] <= 1 for f in found.values())


def test_no_labelled_language_leaves_texts_undetermined(spark):
    rows = spark.createDataFrame([(1, "abc", None)], "doc_id int, text string, lang string")
    model = fit_languages(rows, "doc_id", "text", "lang")
    assert rows.select(language_column(model, F.col("text"))["lang"]).first()[0] == "und"


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts in which one made-up insult marks the toxic ones; a label is missing or repeated now and then."""
    rnd = random.Random(2)
    texts, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        words = _sentence(rnd, "en", 30).split()
        if toxic:
            words[rnd.randrange(30)] = rnd.choice(["grobnitz", "grobnitzen"])
        texts.append((i, " ".join(words), "x"))
        labels.append((i, 1, int(toxic)))
    labels += [labels[0], (None, 1, 1), (398, 1, None)]
    documents = spark.createDataFrame([*texts, *[(i, t, "x") for i, t in ODD]], "doc_id int, text string, label string")
    return documents, spark.createDataFrame(labels, "doc_id int, quality int, toxic int")


def test_toxicity_on_held_out_text(spark, labelled):
    documents, labels = labelled
    model = fit_toxicity(documents, labels.where("doc_id % 5 <> 0"))
    scored = documents.select("doc_id", toxicity_column(model, F.col("text")).alias("score")).collect()
    scores = {r["doc_id"]: r["score"] for r in scored}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(0, 400, 5))
    assert all(scores[i] < 0.5 for i, _ in ODD)
    clean = fit_toxicity(documents, labels.where("toxic = 0"))
    assert documents.select(F.max(toxicity_column(clean, F.col("text")))).first()[0] < 1e-100


def test_mixing_meets_targets(spark, labelled):
    documents, labels = labelled
    documents = documents.where("doc_id < 900")
    domains = labels.select("doc_id", F.when(F.col("toxic") == 1, "bad").otherwise("good").alias("domain"))
    rates = mixing_rates(documents, domains.where("doc_id is not null").dropDuplicates(["doc_id"]), {"good": 0.9, "bad": 0.1}).collect()
    bad, good = (sum(r["tokens"] * r["rate"] * r["posteriors"][i] for r in rates) for i in (0, 1))
    assert len(rates) == 400
    assert abs(good / (good + bad) - 0.9) < 0.02
    assert all(r["rate"] > 0.98 for r in rates if r["doc_id"] % 4)
    assert mixing_rates(documents.limit(0), domains.limit(0), {"good": 1.0}).count() == 0


@pytest.mark.parametrize("scarce", [0, 2])
def test_scarce_domain_costs_no_text_of_the_others(spark, scarce):
    posteriors = np.array([[1.0, 0.0, 0.0]] * (900 - scarce) + [[0.0, 1.0, 0.0]] * 100 + [[0.0, 0.0, 1.0]] * scarce)
    members = spark.createDataFrame([(10, p.tolist()) for p in posteriors], "tokens bigint, posteriors array<double>")
    rates = _rates(posteriors, fit_steps(members, [0.96, 0.03, 0.01], 1.0), 1.0)[0]
    clean, low, rare = rates @ posteriors
    assert clean > 0.99 * (900 - scarce) and rare >= 0.99 * scarce
    assert abs(low / clean - 0.03 / 0.96) < 0.01


@pytest.mark.parametrize(("mixed", "met", "kept"), [(60, True, 0.95), (600, False, 0.85)])
def test_documents_of_several_domains_give_way_to_the_targets(spark, mixed, met, kept):
    kinds = [([0.99, 0.008, 0.002], 1000), ([0.5, 0.45, 0.05], mixed), ([0.0, 1.0, 0.0], 30), ([0.0, 0.0, 1.0], 20)]
    posteriors = np.array([shares for shares, count in kinds for _ in range(count)])
    members = spark.createDataFrame([(10, p.tolist()) for p in posteriors], "tokens bigint, posteriors array<double>")
    rates = _rates(posteriors, fit_steps(members, [0.96, 0.03, 0.01], 1.0, give_up=0.05), 1.0)[0]
    totals = rates @ posteriors
    shares = totals / totals.sum()
    assert (shares[1] < 0.035 and shares[2] < 0.015) == met
    assert totals[0] > kept * posteriors[:, 0].sum()
    assert rates[:1000].min() > 0.95


def test_mixing_keeps_text_if_a_domain_has_no_labels(spark, labelled):
    documents, labels = labelled
    domains = labels.where("doc_id is not null").select("doc_id", F.lit("good").alias("domain")).distinct()
    rates = mixing_rates(documents, domains, {"good": 0.9, "bad": 0.1}).collect()
    assert len(rates) == documents.count() and all(r["rate"] > 0.98 for r in rates)
