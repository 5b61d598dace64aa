"""Importance resampling: draw the documents whose word runs look most like a target set's.

Runs of words fall into hashed buckets. How much more often a bucket occurs in the target than in the documents
is its gain, a document's weight is the sum of its runs' gains, and noise from a hash of its id turns the
best scores into a random draw by weight. The scores are ranked by a distributed radix sort.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import utf8, words
from kestrel.session import ensure_checkpoint_dir
from kestrel.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 3
_DIGIT_BITS = 12
_BLOCK_ROWS = 1 << 16
_CHUNK_BYTES = 4 << 20


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """The checksum table for single bytes, and tables that carry a checksum over 2**k zero bytes."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    one = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    over = [table[one & 255] ^ (one >> 8)]
    while len(over) < 32:
        over.append(_carried(over[-1], over[-1]))
    return table, np.stack(over)


def _carried(over: np.ndarray, sums: np.ndarray) -> np.ndarray:
    return over[0][sums & 255] ^ over[1][sums >> 8 & 255] ^ over[2][sums >> 16 & 255] ^ over[3][sums >> 24]


_BYTE, _ZEROS = _crc_tables()


def _over_zeros(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums carried over as many zero bytes as ``lengths`` says, in one step for each of its bits."""
    sums = sums.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        has = np.flatnonzero(lengths >> bit & 1)
        sums[has] = _carried(_ZEROS[bit], sums[has])
    return sums


def _word_sums(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, short: int = 32) -> np.ndarray:
    """The CRC-32 of each word, byte by byte for all short words at once."""
    sums, lengths = np.full(len(starts), 0xFFFFFFFF, np.uint32), stops - starts
    alive = np.flatnonzero(lengths <= short)
    for i in range(short):
        alive = alive[lengths[alive] > i]
        sums[alive] = _BYTE[(sums[alive] ^ data[starts[alive] + i]) & 255] ^ (sums[alive] >> 8)
    sums = ~sums
    for i in np.flatnonzero(lengths > short):
        sums[i] = zlib.crc32(data[starts[i] : stops[i]])
    return sums


def text_features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For groups of neighbouring texts: first text, number of texts, and the text and the bucket of each feature.

    Features are the runs of one to ``LONGEST_RUN`` words, joined by one space. Their checksums follow from
    those of the words, so that no run is ever written out.
    """
    data, bounds = utf8(column)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK_BYTES, "right")) - 1)
        own = bounds[at : end + 1]
        parts = [(_word_sums(p.data, p.starts, p.stops), p.stops - p.starts, p.owners) for p in words(data[own[0] : own[-1]], own - own[0])]
        if parts:
            sums, lengths, owners = (np.concatenate(x) for x in zip(*parts, strict=True))
        else:
            sums, lengths, owners = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)
        spaced = _over_zeros(np.full(len(sums), zlib.crc32(b" "), np.uint32), lengths) ^ sums
        runs, places, found = sums, np.arange(len(sums)), []
        for size in range(1, LONGEST_RUN + 1):
            found.append((owners[places], runs % BUCKETS))
            places = places[: max(len(places) - 1, 0)]
            goes_on = owners[places] == owners[np.minimum(places + size, len(owners) - 1)] if len(places) else places > 0
            goes_on &= places + size < len(owners)
            runs, places = runs[: len(places)][goes_on], places[goes_on]
            runs = _over_zeros(runs, lengths[places + size] + 1) ^ spaced[places + size]
        yield at, end - at, np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found]).astype(np.int64)
        at = end


def _bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, _, buckets in text_features(batch.column(0)):
                counts += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much likelier a feature of the target falls into it
    than one of the documents; each count is raised by one."""
    have, want = _bucket_counts(documents), _bucket_counts(target)
    all_have, all_want = float(have.sum() + BUCKETS), float(want.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_have / ((s + 1.0) * all_want))) for s, t in zip(have.tolist(), want.tolist(), strict=True)])


def _digits(value: Column, largest: int) -> list[Column]:
    """The digits of a number from 0 to ``largest``, lowest first."""
    steps = range(0, max(largest.bit_length(), 1), _DIGIT_BITS)
    return [F.shiftright(value, i).bitwiseAND((1 << _DIGIT_BITS) - 1).cast("int") for i in steps]


def radix_ranks(rows: DataFrame, score: str, tie: str) -> DataFrame:
    """Add ``rank``: 1, 2, 3, ... by falling ``score``, then rising ``tie``; both are whole numbers.

    A distributed radix sort from the lowest digit of ``tie`` to the highest of ``score``. Rows lie in blocks of
    bounded size. A pass counts the digits of every block; the running sum of these counts, digit by
    digit and within a digit block by block, says where each block's rows of that digit go, in their present
    order. So no task sorts or holds more than a block, whatever values repeat. A null ``tie`` comes last; rows
    equal in both take neighbouring ranks in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    span = rows.agg(F.count("*").alias("n"), *[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate((score, tie)) for f in (F.min, F.max)]).first()
    count, low, high = span["n"], span["min_1"] or 0, span["max_1"] or 0
    falling = F.lit(span["max_0"] or 0) - F.col(score)
    rising = F.coalesce(F.col(tie) - F.lit(low), F.lit(high - low + 1))
    digits = _digits(rising, high - low + 1) + _digits(falling, (span["max_0"] or 0) - (span["min_0"] or 0))
    blocks = count // _BLOCK_ROWS + 1
    names = rows.columns
    # Any order will do to begin with; it is fixed in the checkpoint.
    placed = rows.withColumn("_block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    for digit in digits:
        marked = placed.withColumn("_digit", digit)
        counts = marked.groupBy("_digit", "_block").agg(F.count("*").alias("_n"))
        before = F.sum("_n").over(Window.partitionBy("_digit").orderBy("_block")) - F.col("_n")
        # One row for each value of a digit: 2**_DIGIT_BITS at most.
        whole = counts.groupBy("_digit").agg(F.sum("_n").alias("_n"))
        first = whole.select("_digit", (F.sum("_n").over(Window.orderBy("_digit")) - F.col("_n")).alias("_first"))
        goes_to = counts.withColumn("_before", before).join(F.broadcast(first), "_digit").select("_digit", "_block", (F.col("_first") + F.col("_before")).alias("_start"))
        own = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_at"))
        moved = marked.withColumn("_own", own).join(goes_to, ["_digit", "_block"]).withColumn("_at", F.col("_start") + F.col("_own") - 1)
        placed = moved.withColumn("_block", F.floor(F.col("_at") / _BLOCK_ROWS)).select(*names, "_block", "_at").checkpoint()
    return placed.select(*names, (F.col("_at") + 1).alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every row of ``documents`` (doc_id, text).

    ``target`` (text) is what the drawn documents shall look like. ``rank`` numbers the drawn ones: ``percent`` of
    the documents with at least ``least_words`` words, by falling score and then by smaller ``doc_id``, a whole number;
    it is null for all others. Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased. A
    null text has no features and weight 0. A null id hashes like an empty one and comes last in a tie.
    """
    spark = documents.sparkSession
    gains = spark.sparkContext.broadcast(bucket_gains(documents, target))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, weight = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for at, size, owners, buckets in text_features(batch.column("text")):
                count[at : at + size] = np.bincount(owners, minlength=size)
                # Sums of whole numbers below 2**53 are exact.
                weight[at : at + size] = np.bincount(owners, gains.value[buckets], size)
            yield pa.record_batch([batch.column("row"), batch.column("doc_id"), pa.array(count), pa.array(weight)], names=["row", "doc_id", "n_features", "weight"])

    lot = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((lot + 0.5) / 4294967296.0)))
    kind = documents.schema["doc_id"].dataType.simpleString()
    ensure_checkpoint_dir(spark)
    scored = (
        documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
        .mapInArrow(weigh, f"row bigint, doc_id {kind}, n_features bigint, weight bigint")
        .withColumn("score", F.col("weight") + noise)
        .checkpoint()
    )
    # n words have n + (n - 1) + (n - 2) runs.
    least = sum(max(least_words - i, 0) for i in range(LONGEST_RUN))
    able = scored.where(F.col("n_features") >= least).select("row", F.col("doc_id").cast("long").alias("id"), "score")
    drawn = able.count() * percent // 100
    ranks = radix_ranks(able, "score", "id").where(F.col("rank") <= drawn).select("row", "rank")
    return scored.join(ranks, "row", "left").select("doc_id", "n_features", "weight", "score", "rank")


def document_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn to look like the benchmark texts, with every document's score."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
