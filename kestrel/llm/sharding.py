"""Packing documents into shards of equal bytes, tokens and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kestrel.sources.tables import read_table

ROW_BYTES = 16


def place_bundles(loads: np.ndarray, shards: int, fixed: np.ndarray) -> np.ndarray:
    """The shard of each bundle; ``loads`` has its bytes, tokens and rows, ``fixed`` its shard if that is
    settled, else -1.

    Largest bundles go first, each to the shard whose residual capacity has the highest dot product
    with the bundle; capacities are the shards' equal parts of the totals. Ties go to the lowest
    shard.
    """
    sizes = loads / np.maximum(loads.sum(axis=0), 1) * shards
    room = np.ones((shards, loads.shape[1]))
    placed = fixed.astype(np.int64)
    np.subtract.at(room, placed[placed >= 0], sizes[placed >= 0])
    for bundle in np.argsort(-sizes.max(axis=1), kind="stable"):
        if placed[bundle] < 0:
            placed[bundle] = shard = int(np.argmax(room @ sizes[bundle]))
            room[shard] -= sizes[bundle]
    return placed


def _with_room(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each group that fits into one whole, largest first, or -1."""
    room = np.ones((shards, sizes.shape[1]))
    placed = np.full(len(sizes), -1)
    for group in np.argsort(-sizes.max(axis=1), kind="stable"):
        fits = (room >= sizes[group] - 1e-9).all(axis=1)
        if fits.any():
            placed[group] = shard = int(np.argmax(np.where(fits, room @ sizes[group], -np.inf)))
            room[shard] -= sizes[group]
    return placed


def place_whole(sizes: np.ndarray, pieces: np.ndarray, shards: int, fill: int, slack: float = 0.005) -> np.ndarray:
    """The shard of each group that can stay whole, or -1 if it must be split.

    ``sizes`` are the groups' parts of one shard's bytes, tokens and rows, ``pieces`` what each would be
    split into. A group stays whole if a shard has room for it and the shards can still be filled up
    evenly, to within ``slack``, with split groups and ``fill`` equal parts of all other documents for
    each shard. Groups are tried together and halved where that fails, so few trials are needed.
    """
    rest = np.repeat(np.maximum(shards - sizes.sum(axis=0), 0)[None] / (fill * shards), fill * shards, axis=0)
    kept = np.full(len(sizes), -1)

    def settle(tried: np.ndarray) -> None:
        nonlocal kept
        whole = np.union1d(np.flatnonzero(kept >= 0), tried)
        placed = np.full(len(sizes), -1)
        placed[whole] = _with_room(sizes[whole], shards)
        split = np.flatnonzero(placed < 0)
        parts = np.repeat(sizes[split] / pieces[split, None], pieces[split], axis=0)
        loads = np.concatenate([sizes[placed >= 0], parts, rest])
        shard = place_bundles(loads, shards, np.concatenate([placed[placed >= 0], np.full(len(parts) + len(rest), -1)]))
        filled = np.stack([np.bincount(shard, load, shards) for load in loads.T])
        if np.abs(filled - filled.mean(axis=1, keepdims=True)).max() <= slack:
            kept = placed
        elif len(tried) > 1:
            settle(tried[: len(tried) // 2])
            settle(tried[len(tried) // 2 :])

    if len(sizes):
        settle(np.argsort(-sizes.max(axis=1), kind="stable"))
    return kept


def shard_documents(documents: DataFrame, shards: int, bundles_per_shard: int = 512) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, document)`` for every row of ``documents`` (doc_id, text).

    ``document`` holds the row with all its columns, which need not be read if it is not selected.
    A document's size is the UTF-8 length of its text plus ``ROW_BYTES``; a null text has none. Equal
    texts form a group and share a shard, unless no shard has room for the whole group or the shards would
    become uneven: it is then split by document id. Groups above an eighth of a shard are placed one by
    one; the others fall into ``shards * bundles_per_shard`` bundles by hash, so what the driver packs is
    bounded whatever the input. ``slot`` counts up from 0 without gaps in each shard.
    """
    bundles = shards * bundles_per_shard
    tokens = F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), r"\s+"), "")).cast("long")
    measured = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        tokens.alias("tokens"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("group"),
        F.struct(*documents.columns).alias("document"),
    )
    sums = [F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count("*").alias("rows")]
    groups = measured.groupBy("group").agg(*sums)
    total = groups.agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.sum("rows").alias("rows")).first()
    # At most 3 * shards * 8 groups can each hold over 1 / (8 * shards) of some total.
    shares = [F.col(name) * (8.0 * shards) / F.lit(float(max(total[name] or 1, 1))) for name in ("size", "tokens", "rows")]
    large = groups.withColumn("share", F.greatest(*shares)).where("share > 1").orderBy("group").toPandas()
    totals = np.array([max(total[name] or 1, 1) for name in ("size", "tokens", "rows")], float)
    split = np.ceil(large["share"].astype(float)) * (bundles_per_shard // 8)
    large["pieces"] = np.where(large["rows"] > 1, split, 1).astype(np.int64)
    sizes = large[["size", "tokens", "rows"]].to_numpy(float) / totals * shards
    parts = np.minimum(large["pieces"], large["rows"]).to_numpy(np.int64)
    large["whole_shard"] = place_whole(sizes, parts, shards, bundles_per_shard)
    # A group that stays whole still has a bundle for each of its pieces, all placed in one shard.
    large["own"] = np.where(large["whole_shard"] >= 0, bundles + np.cumsum(large["pieces"]) - large["pieces"], -1)
    shard_of_piece = np.repeat(large["whole_shard"].to_numpy(np.int64), large["pieces"])
    pieces = documents.sparkSession.createDataFrame(large[["group", "pieces", "own"]], "group long, pieces long, own long")
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))
    hashed = F.pmod(F.xxhash64("group", piece), F.lit(bundles))
    bundled = measured.join(F.broadcast(pieces), "group", "left").withColumn(
        "bundle", F.when(F.col("own") >= 0, F.col("own") + piece).otherwise(hashed).cast("int")
    )
    loads = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").toPandas()
    fixed = np.full(len(loads), -1)
    own = (loads["bundle"] >= bundles).to_numpy()
    fixed[own] = shard_of_piece[loads["bundle"].to_numpy()[own] - bundles]
    loads["shard"] = place_bundles(loads[["size", "tokens", "rows"]].to_numpy(float), shards, fixed)
    loads["first_slot"] = loads.groupby("shard")["rows"].cumsum() - loads["rows"]
    placed = documents.sparkSession.createDataFrame(
        loads[["bundle", "shard", "first_slot"]], "bundle int, shard int, first_slot long"
    )
    order = Window.partitionBy("bundle").orderBy("doc_id", "text_crc32", "size")
    return (
        bundled.withColumn("place", F.row_number().over(order))
        .join(F.broadcast(placed), "bundle")
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"), "document")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes, with each document's place in its shard."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
