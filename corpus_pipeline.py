"""From raw documents to training shards: each stage reads what the one before it kept.

    spark-submit --py-files kestrel.zip corpus_pipeline.py TABLES_DIR OUTPUT

``TABLES_DIR`` holds ``documents``, ``labels`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.decontamination import contamination
from kestrel.llm.languages import UNDETERMINED, fit_languages, language_column
from kestrel.llm.mixing import DOMAIN_WEIGHTS, drawn, label_domains, mixing_rates
from kestrel.llm.sharding import shard_documents
from kestrel.llm.simhash import near_duplicates
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be made out; name the language where it is missing."""
    found = language_column(fit_languages(docs, "doc_id", "text", "lang"), F.col("text"))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), found["lang"].alias("found")).where(F.col("found") != UNDETERMINED)
    return marked.select(
        *[F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col("doc")[c].alias(c) for c in docs.columns]
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or one without
    id if none has any. Rows that share an id but not their text are different documents."""
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    groups = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    keyed = docs.select(row.alias("row"), F.struct(*docs.columns).alias("doc"))
    return keyed.join(chosen, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def _by_row(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, under a ``row`` key of its id and text, as ids may be missing or shared."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct(*docs.columns).alias("doc"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat benchmark items in at least a twentieth of their words. One without text stays."""
    keyed = _by_row(docs)
    judged = contamination(keyed.select(F.col("row").alias("doc_id"), "doc.text"), read_table(spark, sf_dir, "benchmark"))
    return keyed.join(judged.where("contaminated").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def to_target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that clean, low-quality and toxic text reach their target weights; none is
    repeated. A document without text moves no total and is drawn like any other; without labels all stay."""
    keyed = _by_row(docs)
    domains = keyed.select("doc.doc_id", "row").join(label_domains(read_table(spark, sf_dir, "labels")), "doc_id")
    rates = mixing_rates(
        keyed.select(F.col("row").alias("doc_id"), "doc.text"), domains.select(F.col("row").alias("doc_id"), "domain"), DOMAIN_WEIGHTS, most=1.0
    )
    drawn_rows = rates.where(drawn(F.col("rate"), F.col("doc_id")) > 0).select(F.col("doc_id").alias("row"))
    return keyed.join(drawn_rows, "row", "left_semi").select("doc.*")


def into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its place there, ``slot``; a name that the documents have already gets
    an underscore. A document without text takes up a place, too."""
    placed = shard_documents(docs, SHARDS)
    return placed.select("document.*", *[F.col(name).alias(_free_name(name, docs.columns)) for name in ("shard", "slot")])


def _free_name(name: str, taken: list[str]) -> str:
    while name.lower() in {column.lower() for column in taken}:
        name += "_"
    return name


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", to_target_mix),
    ("sharding", into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again, so
    a lost executor costs no more than the stage at work."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), sys.argv[1]).write.parquet(sys.argv[2])
