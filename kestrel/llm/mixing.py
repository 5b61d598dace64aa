"""Mixing documents so that expected domain token totals match target weights."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.factorization import fit_machines, probability_column
from kestrel.llm.samples import bounded_sample
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

# Domains of the labelled documents, and the share of training tokens wanted from each.
DOMAIN_WEIGHTS = {"clean": 0.96, "low_quality": 0.03, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from the quality and toxicity marks; a document marked more than once
    takes its worst mark, and rows without id or marks are left out."""
    marks = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("quality").alias("quality"))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return marks.select("doc_id", domain.alias("domain")).where(F.col("doc_id").isNotNull() & F.col("domain").isNotNull())


def _rates(posteriors: np.ndarray, pushes: list[np.ndarray], most: float) -> tuple[np.ndarray, np.ndarray]:
    """The rates after the given gradient steps, and the point that the next step starts from.

    Every document starts at rate 1. A step ends with the projection onto ``[0, most]``; the next one
    starts a little further along the same way (accelerated projected gradient).
    """
    rates = ahead = np.ones(len(posteriors))
    pace = 1.0
    for push in pushes:
        before, rates = rates, np.clip(ahead + posteriors @ push, 0.0, most)
        pace, last = (1 + np.sqrt(1 + 4 * pace**2)) / 2, pace
        ahead = rates + (last - 1) / pace * (rates - before)
    return rates, ahead


def fit_steps(
    members: DataFrame, weights: list[float], most: float, give_up: float = 0.05, max_steps: int = 24, tolerance: float = 1e-4
) -> list[np.ndarray]:
    """Projected-gradient steps that bring the domain totals to the target weights.

    ``members`` has ``tokens`` and ``posteriors`` of each document. Minimises the squared distance
    of ``sum(rate * tokens * posterior)`` to the targets. The domain with the largest weight, of those
    that have tokens, sets the target total. Documents that belong to several domains at once may keep
    the others above their shares; the share ``give_up`` of the main domain's tokens may then be left out with
    them. Where that is not enough, the steps end in the least-squares compromise between both. A domain too
    scarce for its share is used as far as ``most`` allows and stays under-filled, so it costs no text of the others. A step needs only the totals under the present rates, which are
    added up where the documents lie: the driver sees one number for each domain and partition sum.
    """

    def totals(pushes: list[np.ndarray]) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(weights))
            for batch in batches:
                tokens = batch.column(0).to_numpy(zero_copy_only=False).astype(float)
                posteriors = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(weights))
                total += (_rates(posteriors, pushes, most)[1] * tokens) @ posteriors
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], names=["domain", "tokens"])

        sums = members.select("tokens", "posteriors").mapInArrow(add, "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens"))
        found = np.zeros(len(weights))
        for domain, tokens in sums.collect():
            found[domain] = tokens
        return found

    supply = totals([])
    if not supply.sum():
        return []
    share = np.where(supply > 0, weights, 0.0)
    main = int(np.argmax(share))
    if not share[main]:
        return []
    # What each domain should hold for every token of the main one.
    ratio = share / share[main]
    others = np.arange(len(ratio)) != main
    reach = 1 + (ratio[others] ** 2).sum()
    pushes: list[np.ndarray] = []
    current = supply
    for _ in range(max_steps):
        wanted = ratio * current[main]
        missing = np.minimum(wanted, most * supply) - current
        missing[main] = np.clip(current[main], (1 - give_up) * supply[main], supply[main]) - current[main]
        # More of the main domain also moves what the others should hold.
        push = missing.copy()
        push[main] -= (missing * ratio)[others & (wanted < most * supply)].sum()
        push /= supply.sum() * reach
        if np.abs(push).max() < tolerance:
            break
        pushes.append(push)
        current = totals(pushes)
    return pushes


def mixing_rates(
    documents: DataFrame, domains: DataFrame, weights: Mapping[str, float], most: float = 1.0, max_rows: int = 10_000
) -> DataFrame:
    """``(doc_id, tokens, posteriors, rate)`` for every row of ``documents``.

    ``domains`` (doc_id, domain) labels some documents; a classifier fitted on at most about
    ``max_rows`` of them gives every document a posterior for each domain of ``weights``, in the order
    of their names. ``rate`` is how many copies of the document the mix should hold on average, from
    0 to ``most``. Documents without any word have no tokens and do not move the totals. Labels
    outside ``weights`` are left out; a domain of ``weights`` that no label has gets posterior 0, and the
    others keep their weights relative to each other.
    """
    names = sorted(weights)
    chosen = bounded_sample(domains.where(F.col("domain").isin(names)), "doc_id", max_rows)
    machines = fit_machines(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "domain")
    known = [name for name in names if name in machines]
    odds = probability_column([machines[name] for name in known], F.col("text")) if known else F.array().cast("array<double>")
    path = scratch_path(documents.sparkSession, "mixing")
    tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")).cast("long")
    scored = documents.select("doc_id", tokens.alias("tokens"), odds.alias("odds"))
    total = F.aggregate("odds", F.lit(1e-300), lambda a, b: a + b)
    shares = F.array(*[F.element_at("odds", known.index(n) + 1) / total if n in known else F.lit(0.0) for n in names])
    scored.select("doc_id", "tokens", shares.alias("posteriors")).write.parquet(path)
    members = documents.sparkSession.read.parquet(path)
    pushes = fit_steps(members, [weights[name] for name in names], most)

    @F.arrow_udf("double")
    def rate(posteriors: pa.Array) -> pa.Array:
        shares = posteriors.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(names))
        return pa.array(_rates(shares, pushes, most)[0])

    return members.withColumn("rate", rate("posteriors"))


def drawn(rate, key):
    """Whole copies of a document for its rate: the fraction is rounded up for that share of the
    documents, chosen by a hash of ``key``."""
    chance = F.pmod(F.xxhash64(F.lit("mix"), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("long")).cast("long")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document its tokens, domain posteriors, sampling rate and drawn copies."""
    documents = read_table(spark, tables_dir, "documents")
    mixed = mixing_rates(documents, label_domains(read_table(spark, tables_dir, "labels")), DOMAIN_WEIGHTS)
    posteriors = [F.element_at("posteriors", i + 1).alias(f"p_{name}") for i, name in enumerate(sorted(DOMAIN_WEIGHTS))]
    return mixed.select("doc_id", "tokens", *posteriors, "rate", drawn(F.col("rate"), F.col("doc_id")).alias("copies"))
