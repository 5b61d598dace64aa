"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.samples import bounded_sample
from kestrel.sources.tables import read_table

UNDETERMINED = "und"
_PIECE_CHARS = 1 << 18
_GAP = "  "


@dataclass(frozen=True)
class LanguageModel:
    """``log_probability[bucket, language]`` holds one row for each bucket of hashed n-grams. All
    languages are equally likely beforehand."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _pieces(texts: list[str]) -> Iterator[tuple[list[int], str, list[int]]]:
    """Owners, joined text and starts of groups of texts; a long text comes in several pieces that
    overlap by two characters, so every n-gram is seen once."""
    owners: list[int] = []
    starts: list[int] = []
    parts: list[str] = []
    size = 0
    for owner, text in enumerate(texts):
        text = _GAP + text.lower() + _GAP
        for at in range(0, len(text) - 2, _PIECE_CHARS):
            part = text[at : at + _PIECE_CHARS + 2]
            owners.append(owner)
            starts.append(size)
            parts.append(part)
            size += len(part)
            if size >= _PIECE_CHARS:
                yield owners, "".join(parts), starts
                owners, starts, parts, size = [], [], [], 0
    if parts:
        yield owners, "".join(parts), starts


def _grams(joined: str, starts: list[int], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the two- and three-letter grams at each character, and which of them count:
    grams lie within one piece and hold a letter. Everything but letters reads as a space."""
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, 32).astype(np.uint32)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA77)
    triple = pair + c * np.uint32(0xC2B2AE3D) + np.uint32(0x27D4EB2F)
    counted = (b != 32) | ((a != 32) & (c != 32))
    ends = np.array(starts[1:], dtype=np.int64)
    counted[ends - 1] = counted[ends - 2] = False
    found = []
    for gram in (pair, triple):
        gram = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        found.append((gram ^ (gram >> np.uint32(13))) % np.uint32(buckets))
    return found[0], found[1], counted


def _gram_counts(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            texts = batch.column(1).to_pylist()
            for language in sorted(set(languages)):
                total = np.zeros(buckets, np.int64)
                own = [texts[i] or "" for i in np.flatnonzero(languages == language)]
                for _, joined, starts in _pieces(own):
                    pair, triple, counted = _grams(joined, starts, buckets)
                    total += np.bincount(pair[counted], minlength=buckets)
                    total += np.bincount(triple[counted], minlength=buckets)
                seen = np.flatnonzero(total)
                yield pa.record_batch(
                    [pa.array([language] * len(seen), pa.string()), pa.array(seen), pa.array(total[seen])],
                    names=["lang", "bucket", "grams"],
                )

    return count


def fit_languages(
    labelled: DataFrame, key: str, text: str, lang: str, max_rows: int = 20_000, buckets: int = 1 << 16
) -> LanguageModel:
    """Learn the languages named in ``lang`` from at most about ``max_rows`` labelled rows.

    Rows without text or language are left out. The model has ``buckets`` log-probabilities for
    each language, so what the driver gathers is bounded by the number of languages. Without any
    labelled row the model knows no language and every text is undetermined.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    chosen = bounded_sample(known.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")), "key", max_rows)
    counts = (
        chosen.select("lang", "text")
        .mapInArrow(_gram_counts(buckets), "lang string, bucket bigint, grams bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toPandas()
    )
    languages = tuple(sorted(counts["lang"].unique()))
    table = np.full((buckets, len(languages)), 0.5)
    for i, language in enumerate(languages):
        own = counts[counts["lang"] == language]
        table[own["bucket"].to_numpy(), i] += own["grams"].to_numpy()
    totals = table.sum(axis=0)
    return LanguageModel(languages, np.log(table / totals).astype(np.float32))


def language_column(model: LanguageModel, text: Column) -> Column:
    """``struct<lang, score>`` for each text: the likeliest language and its posterior probability.

    A null text and a text without any letter are ``und`` with score 0. Of equally likely languages
    the first by name is given.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        table, count = known.log_probability, len(known.languages)
        for batch in batches:
            if not count:
                yield pa.array([{"lang": UNDETERMINED, "score": 0.0}] * len(batch), pa.struct([("lang", pa.string()), ("score", pa.float64())]))
                continue
            texts = [x or "" for x in batch.to_pylist()]
            logs = np.zeros((len(texts), count))
            lettered = np.zeros(len(texts), bool)
            for owners, joined, starts in _pieces(texts):
                pair, triple, counted = _grams(joined, starts, len(table))
                likelihood = (table[pair] + table[triple]) * counted[:, None]
                np.add.at(logs, owners, np.add.reduceat(likelihood, starts, axis=0, dtype=np.float64))
                np.logical_or.at(lettered, owners, np.logical_or.reduceat(counted, starts))
            best = logs.argmax(axis=1)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            score = np.where(lettered, 1 / odds.sum(axis=1), 0.0)
            names = np.array([*known.languages, UNDETERMINED], dtype=object)[np.where(lettered, best, count)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], ["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from two thirds of the labelled ones.

    Documents whose id has a CRC-32 of remainder 1 modulo 3 are held out from learning.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(documents.where(~held_out), "doc_id", "text", "lang")
    found = language_column(model, F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
