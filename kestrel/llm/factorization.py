"""Factorization machines over hashed terms: linear weights plus learnt pairwise interactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import RangeHashes, distinct, scramble, utf8, words

TERM_BITS = 20
# A term is a whole word or its first bytes, which join the inflected forms of one stem.
STEM_BYTES = (4, 5, 6)


@dataclass(frozen=True)
class FactorizationMachine:
    """``bias + sum w_i + sum_(i<j) <v_i, v_j>`` over the known terms that a text holds."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray


def text_terms(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``(text, term)`` pairs of a text column, sorted.

    ``known``: for every hashed term, its number among the terms that matter, or -1; without it, all
    terms are given by their hash.
    """
    pairs = [np.empty(0, np.int64)]
    data, bounds = utf8(column)
    for piece in words(data, bounds):
        hashes = RangeHashes(piece.data)
        for length in (0, *STEM_BYTES):
            longer = slice(None) if not length else piece.stops - piece.starts > length
            starts, owners = piece.starts[longer], piece.owners[longer]
            stops = starts + length if length else piece.stops
            hashed = scramble(hashes.of(starts, stops) + np.uint64(length)) >> np.uint64(64 - TERM_BITS)
            terms = hashed.astype(np.int64)
            if known is not None:
                terms = known[terms].astype(np.int64)
                owners, terms = owners[terms >= 0], terms[terms >= 0]
            pairs.append(distinct(owners << TERM_BITS | terms))
    found = distinct(np.concatenate(pairs))
    return found >> TERM_BITS, found & ((1 << TERM_BITS) - 1)


def telling_terms(owners: np.ndarray, terms: np.ndarray, positive: np.ndarray, most: int, least_z: float = 4.0) -> np.ndarray:
    """The terms whose share of texts differs most between positive and other rows, by a
    two-proportion z-test; chance differences below ``least_z`` are left out."""
    n_positive, n_other = max(1, positive.sum()), max(1, (~positive).sum())
    inside = np.bincount(terms, positive[owners], 1 << TERM_BITS)
    both = np.bincount(terms, minlength=1 << TERM_BITS)
    share = both / len(positive)
    spread = np.sqrt(share * (1 - share) * (1 / n_positive + 1 / n_other)) + 1e-12
    z = np.abs(inside / n_positive - (both - inside) / n_other) / spread
    z[both < 3] = 0
    best = np.argsort(-z, kind="stable")[:most]
    return np.sort(best[z[best] >= least_z])


def train(owners: np.ndarray, terms: np.ndarray, positive: np.ndarray, rank: int, max_terms: int, steps: int) -> FactorizationMachine:
    """Fit by full-batch Adam on the logistic loss with a small L2 penalty."""
    chosen = telling_terms(owners, terms, positive, max_terms)
    number = np.full(1 << TERM_BITS, -1, np.int64)
    number[chosen] = np.arange(len(chosen))
    held = number[terms] >= 0
    n, size = len(positive), len(chosen)
    present = np.zeros((n, size + 1), np.float32)
    present[owners[held], number[terms[held]]] = 1
    present[:, size] = 1  # the bias
    target = positive.astype(np.float32)
    rate = np.clip(target.mean(), 0.5 / n, 1 - 0.5 / n)
    parameters = np.zeros((size + 1, 1 + rank), np.float32)
    parameters[:size, 1:] = np.random.default_rng(7).normal(0, 0.05, (size, rank))
    parameters[size, 0] = np.log(rate / (1 - rate))
    first, second = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        sums = present @ parameters
        squares = present @ (parameters[:, 1:] ** 2).sum(axis=1)
        logit = sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - target) / n
        slopes = present.T @ (error[:, None] * np.c_[np.ones(n, np.float32), sums[:, 1:]])
        slopes[:, 1:] -= slopes[:, :1] * parameters[:, 1:]
        slopes[:size] += 1e-5 * parameters[:size]
        slopes[size, 1:] = 0
        first, second = 0.9 * first + 0.1 * slopes, 0.99 * second + 0.01 * slopes**2
        parameters -= 0.1 * np.sqrt(1 - 0.99**step) / (1 - 0.9**step) * first / (np.sqrt(second) + 1e-8)
    return FactorizationMachine(float(parameters[size, 0]), chosen, parameters[:size, 0], parameters[:size, 1:])


def _terms_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, terms = text_terms(batch.column(1))
        bounds = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(terms.astype(np.int32)))
        yield pa.record_batch([batch.column(0), lists], names=["label", "terms"])


def fit_machines(
    labelled: DataFrame, text: str, label: str, rank: int = 4, max_terms: int = 1024, steps: int = 120
) -> dict[str, FactorizationMachine]:
    """One machine for each value of ``label``, telling its rows from all others.

    ``labelled`` must be a bounded sample: terms are extracted in parallel, and one task fits the
    machines on the sample's terms. Rows without label are left out; if none is left, there is no
    machine.
    """

    def fit(sample: pd.DataFrame) -> pd.DataFrame:
        lengths = sample["terms"].map(len).to_numpy()
        owners = np.repeat(np.arange(len(sample)), lengths)
        terms = np.concatenate([*sample["terms"], np.empty(0, np.int32)]).astype(np.int64)
        labels = sample["label"].to_numpy()
        rows = []
        for value in sorted(set(labels)):
            machine = train(owners, terms, labels == value, rank, max_terms, steps)
            rows.append((value, machine.bias, machine.terms, machine.weights, machine.factors.ravel()))
        return pd.DataFrame(rows, columns=["label", "bias", "terms", "weights", "factors"])

    fitted = (
        labelled.where(F.col(label).isNotNull())
        .select(F.col(label).cast("string").alias("label"), F.col(text).alias("text"))
        .mapInArrow(_terms_of_rows, "label string, terms array<int>")
        .groupBy()
        .applyInPandas(fit, "label string, bias double, terms array<bigint>, weights array<double>, factors array<double>")
        .collect()
    )
    return {
        row.label: FactorizationMachine(
            row.bias, np.array(row.terms, np.int64), np.array(row.weights, float), np.array(row.factors, float).reshape(-1, rank)
        )
        for row in fitted
    }


def probabilities(column: pa.Array, machines: list[FactorizationMachine]) -> np.ndarray:
    """For each text and machine, the probability that the text belongs to the machine's label."""
    union = distinct(np.concatenate([m.terms for m in machines]))
    known = np.full(1 << TERM_BITS, -1, np.int32)
    known[union] = np.arange(len(union))
    owners, terms = text_terms(column, known)
    scores = np.empty((len(column), len(machines)))
    for i, machine in enumerate(machines):
        number = np.full(len(union) + 1, -1)
        number[known[machine.terms]] = np.arange(len(machine.terms))
        own = number[terms]
        rows, own = owners[own >= 0], own[own >= 0]
        logit = machine.bias + np.bincount(rows, machine.weights[own], len(column))
        for factor in machine.factors.T:
            values = factor[own]
            logit += 0.5 * (np.bincount(rows, values, len(column)) ** 2 - np.bincount(rows, values**2, len(column)))
        scores[:, i] = 1 / (1 + np.exp(-np.clip(logit, -500, 500)))
    return scores


def probability_column(machines: list[FactorizationMachine], text: Column) -> Column:
    """``array<double>``: the probability of each machine's label for a text."""
    shared = SparkSession.active().sparkContext.broadcast(machines)

    @F.arrow_udf("array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = probabilities(batch, shared.value)
            bounds = np.arange(0, found.size + 1, found.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(bounds), pa.array(found.ravel()))

    return score(text)
