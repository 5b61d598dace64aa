"""Benchmark decontamination: winnowed fingerprints find shared passages, exact windows confirm them."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

# What separates words after A-Z is lower-cased: every ASCII character but digits and letters.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def text_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased, and other letters as they are; none for a null."""
    plain = F.length(text) == F.octet_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.coalesce(F.array_remove(F.split(lowered, _BREAKS), ""), F.array().cast("array<string>"))


def gram_size(window: int) -> int:
    """Words hashed at once, for windows of the given number of words."""
    return (window + 1) // 2 - (window > 4)


def _places(values: Column, size: int) -> Column:
    """Where runs of ``size`` values start, from 1; empty if there are fewer values."""
    last = F.size(values) - size + 1
    return F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _sliding(values: Column, size: int, combine: Callable[[Column, Column], Column]) -> Column:
    """One value for each run of ``size`` values, from combining it with later ones in doubling steps.

    Parts of a run may enter twice, so ``combine`` must suit that, as a minimum or a hash does.
    """
    covered, runs = 1, values
    while covered < size:
        step = min(covered, size - covered)
        runs = bind(runs, _combined_with(step, combine))
        covered += step
    return bind(runs, lambda all_runs: F.slice(all_runs, F.lit(1), F.greatest(F.size(all_runs) - size + 1, F.lit(0))))


def _combined_with(step: int, combine: Callable[[Column, Column], Column]) -> Callable[[Column], Column]:
    return lambda runs: F.transform(runs, lambda value, i: combine(value, F.get(runs, i + step)))


def _grams(words: Column, window: int) -> Column:
    return _sliding(F.transform(words, lambda word: F.xxhash64(word)), gram_size(window), F.xxhash64)


def fingerprints(words: Column, window: int) -> Column:
    """The smallest gram hash of every window. Equal windows have the same smallest hash, so texts that
    share a run of ``window`` words share a fingerprint."""
    return F.array_distinct(_sliding(_grams(words, window), window - gram_size(window) + 1, F.least))


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """``(n, passage, items)``: every run of ``window`` words in the items' texts, its length, and the
    items that hold it. An item of fewer words is one shorter run; one without words has none."""
    words = benchmark.select("item_id", text_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    n = F.least(F.size("words"), F.lit(window))
    starts = words.select("item_id", "words", n.alias("n"), F.explode(F.sequence(F.lit(1), F.size("words") - n + 1)).alias("start"))
    passage = F.array_join(F.slice("words", F.col("start"), F.col("n")), " ")
    return starts.select("item_id", "n", passage.alias("passage")).groupBy("n", "passage").agg(
        F.collect_set(F.col("item_id").cast("string")).alias("items")
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13, words_per_hit: int = 20) -> DataFrame:
    """For every row of ``documents`` (doc_id, text), how much of it repeats ``benchmark`` (item_id, text).

    Returns ``(doc_id, n_words, n_hit, items, contaminated)``: words, words inside any run of ``window`` words
    that an item holds too, the items concerned as sorted strings, and whether at least one word in
    ``words_per_hit`` is hit. A null text has no words. Rows that repeat an id with another
    text are judged by their own text; items without id are matched but not listed.

    Fingerprints are joined first; only texts that share one are read again, and only their windows
    around shared fingerprints are compared, word by word. Short items need fingerprints of their own
    length, so each length below ``window`` that occurs costs one more pass.
    """
    spark = documents.sparkSession
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    known = benchmark_windows(benchmark, window)
    hits = spark.createDataFrame([], documents.select(key.alias("doc")).schema).select(
        "doc", F.lit(0).alias("start"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("items")
    )
    texts = documents.select(key.alias("doc"), "text").where(F.col("text").isNotNull())
    # There are at most ``window`` lengths.
    for (n,) in known.select("n").distinct().orderBy("n").collect():
        hits = hits.unionByName(_hits(texts, known.where(F.col("n") == n), n))
    covered = F.flatten(F.transform(F.collect_set(F.struct("start", "n")), lambda r: F.sequence(r["start"], r["start"] + r["n"] - 1)))
    per_text = hits.groupBy("doc").agg(
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    n_words = F.size(text_words(F.col("text"))).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        documents.select("doc_id", key.alias("doc"), n_words.alias("n_words"))
        .join(per_text, "doc", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            ((n_hit > 0) & (n_hit * words_per_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def _hits(texts: DataFrame, passages: DataFrame, n: int) -> DataFrame:
    """``(doc, start, n, items)``: where runs of ``n`` words of the texts are among the passages."""
    marks = passages.select(F.explode(fingerprints(F.split("passage", " "), n)).alias("mark")).distinct()
    shared = (
        texts.select("doc", F.explode(bind(text_words(F.col("text")), lambda words: fingerprints(words, n))).alias("mark"))
        .join(marks, "mark")
        .groupBy("doc")
        .agg(F.collect_set("mark").alias("marks"))
    )
    span = n - gram_size(n) + 1

    def runs(words: Column) -> Column:
        """The runs that hold a shared fingerprint."""
        near = bind(
            F.transform(_grams(words, n), lambda gram: F.array_contains("marks", gram)),
            lambda held: F.filter(_places(held, span), lambda i: F.array_contains(F.slice(held, i, span), True)),
        )
        return F.transform(near, lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, n), " ").alias("passage")))

    near = texts.join(shared, "doc").select("doc", F.inline(bind(text_words(F.col("text")), runs)))
    return near.join(passages.select("passage", "items"), "passage").select("doc", "start", F.lit(n).alias("n"), "items")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, with a digest of the items concerned."""
    judged = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return judged.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
