"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.factorization import FactorizationMachine, fit_machines, probability_column
from kestrel.llm.samples import bounded_sample
from kestrel.sources.tables import read_table


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> FactorizationMachine:
    """Learn from ``documents`` (doc_id, text) marked 0 or 1 by ``labels`` (doc_id, toxic).

    At most about ``max_rows`` labels are used, so their ids may be broadcast. A document labelled
    more than once is toxic if any of its labels says so; null ids and labels are left out. If no
    label says toxic, every text scores 0.
    """
    marked = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
    )
    chosen = bounded_sample(marked, "doc_id", max_rows)
    machines = fit_machines(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "text", "label")
    never = FactorizationMachine(-np.inf, np.empty(0, np.int64), np.empty(0), np.empty((0, 0)))
    return machines.get("1", never)


def toxicity_column(model: FactorizationMachine, text: Column) -> Column:
    """The probability that a text is toxic. Null and empty texts get the model's base rate."""
    return F.element_at(probability_column([model], text), 1)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from four fifths of the labelled ones.

    Documents whose id has a CRC-32 divisible by 5 are held out from learning.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity_column(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
