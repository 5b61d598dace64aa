"""Running word counts over a stream of text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.text import normalized_word, space_tokens
from kestrel.streaming import FILES_PER_BATCH, fold_changes, run_to_end, write_changes

TEXT_LINE_SCHEMA = "doc_id bigint, line_no int, line string"


def word_count_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Normalized word counts kept in streaming state and published to a table.

    Each micro-batch updates the running count of the words it saw and logs
    those counts; after the run the complete counts are published as a table.
    """
    lines = spark.readStream.schema(TEXT_LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    words = lines.select(F.explode(space_tokens(F.col("line"))).alias("token")).select(
        normalized_word(F.col("token")).alias("word")
    )
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_changes(table))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return fold_changes(spark, table, ["word"], "word string, count bigint")
