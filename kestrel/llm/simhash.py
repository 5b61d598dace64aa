"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.components import connected_components
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the lower-cased text's shingles, repeats included; 0 if it has no words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, 1 << 15):
        stop = min(at + (1 << 15), count)
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), 42) for i in range(at, stop)]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash of each text as a ``bigint``.

    A-Z is lower-cased and words are runs of anything but ASCII white space. A bit is set if it is
    set in over half of the shingles' hashes. A text of fewer words than a shingle is one shingle; a
    null text and a text without words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint((x or "").encode("utf-8", "replace"), shingle_words) for x in column.to_pylist()], pa.int64())

    return simhash(text)


def _bit_counts(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and in how many of them each two bits are both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, rows = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
            rows += len(values)
        yield pa.record_batch([pa.array(np.arange(-1, BITS * BITS)), pa.array(np.r_[float(rows), both.ravel()])], names=["cell", "n"])

    cells = fingerprints.select("fingerprint").mapInArrow(count, "cell bigint, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    counts = np.zeros(BITS * BITS + 1)
    for cell, n in cells.collect():
        counts[cell + 1] = n
    return int(counts[0]), counts[1:].reshape(BITS, BITS)


def _partition_bits(share: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into equal parts, keeping bits together that tend to agree.

    A part starts with the free bit that is most correlated with others and takes in the bits most
    correlated with it, so that what is left for the other parts is as independent as possible.
    """
    set_share = np.diag(share)
    spread = np.sqrt(np.maximum(set_share * (1 - set_share), 1e-9))
    related = np.abs((share - np.outer(set_share, set_share)) / np.outer(spread, spread))
    np.fill_diagonal(related, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (related[b, group].sum(), -b)))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _costs(share: np.ndarray, group: list[int], rows: int, most: int) -> list[float]:
    """Estimated work of finding all pairs that differ in at most t bits of a part, for t from -1
    (part not used): keys written and candidate pairs."""
    near = np.zeros(most + 1)
    near[0] = 1.0
    for bit in group:
        differs = 2 * share[bit, bit] * (1 - share[bit, bit])
        near[1:] = near[1:] * (1 - differs) + near[:-1] * differs
        near[0] *= 1 - differs
    keys = np.cumsum([comb(len(group), t) for t in range(most + 1)])
    return [0.0, *(rows * (keys + 1) + rows**2 / 2 * np.cumsum(near))]


def plan_partitions(share: np.ndarray, rows: int, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with a threshold each, at the least estimated work.

    If two fingerprints differ in at most ``distance`` bits and the thresholds sum to
    ``distance - parts + 1``, then at least one part differs in no more bits than its threshold. The
    thresholds may be unequal, and -1 leaves a part out; dynamic programming over the parts finds the
    cheapest. All numbers of parts up to ``distance + 1`` are tried.
    """
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = _partition_bits(share, parts)
        # Thresholds are shifted by one, so they start at 0 and sum to distance + 1.
        reached: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs = _costs(share, group, rows, distance)
            step: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in reached.items():
                for shifted in range(distance + 2 - used):
                    option = (cost + costs[shifted], [*chosen, shifted])
                    if option < step.get(used + shifted, (np.inf, [])):
                        step[used + shifted] = option
            reached = step
        cost, chosen = reached[distance + 1]
        if cost < best[0]:
            best = (cost, [(group, shifted - 1) for group, shifted in zip(groups, chosen, strict=True) if shifted])
    return best[1]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _flipped(part: int, key: Column, flips: list[int]) -> Column:
    """The key of a part with each of the given bit changes."""
    return F.transform(
        F.array(*map(F.lit, flips)), lambda flip: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key"))
    )


def fingerprint_links(fingerprints: DataFrame, distance: int = 3) -> DataFrame:
    """``(a, b)``: all pairs of distinct fingerprints that differ in at most ``distance`` bits.

    ``fingerprints`` holds each fingerprint once. Every pair is found at least once: fingerprints meet
    where a part of their bits agrees up to the part's threshold, and the join keeps only pairs
    within the distance, so candidates are never written out. Adaptive execution splits frequent keys.
    """
    rows, both = _bit_counts(fingerprints)
    plan = plan_partitions(both / max(rows, 1), rows, distance)
    keys, probes = [], []
    for part, (group, threshold) in enumerate(plan):
        mask = F.lit(_signed(sum(1 << b for b in group)))
        flips = [_signed(sum(1 << b for b in bits)) for t in range(threshold + 1) for bits in combinations(group, t)]
        key = F.col("fingerprint").bitwiseAND(mask)
        keys.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probes.append(_flipped(part, key, flips))
    index = fingerprints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*keys)))
    probe = fingerprints.select(F.col("fingerprint").alias("a"), F.inline(F.concat(*probes)))
    within = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return probe.join(index, ["part", "key"]).where((F.col("a") < F.col("b")) & within).select("a", "b")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``distance`` bits, and
    ``component_id`` is the smallest id reachable over links. Documents with the same fingerprint are
    one node, so copies cost no pairs. A group whose ids are all null has a null component.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "simhash")
    documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")).write.parquet(path)
    marked = spark.read.parquet(path)
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(fingerprint_links(first.select("fingerprint"), distance))
    grouped = first.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the smallest document id of its group."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
