"""Approximate nearest neighbours by cross-polytope hashing, reranked exactly."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kestrel.llm.decontamination import bind
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

# Pairs of axes probed in a table; where more are needed, single axes are cheaper.
_MOST_PAIRS = 4096


def _hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, scaled to keep lengths."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
        half *= 2
    return rows / np.sqrt(size)


def signed_axes(vectors: np.ndarray, table: int, number: int) -> np.ndarray:
    """How near each vector is to every signed axis after the pseudo-rotation of one hash of a table:
    three rounds of random signs and a Hadamard transform. The width must be a power of two."""
    signs = np.random.default_rng((number, table)).choice([-1.0, 1.0], (3, vectors.shape[1]))
    for sign in signs:
        vectors = _hadamard(vectors * sign)
    return np.concatenate([vectors, -vectors], axis=1)


def _top(scores: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of each row, highest first."""
    kept = np.argpartition(-scores, count - 1, axis=1)[:, :count]
    return np.take_along_axis(kept, np.argsort(-np.take_along_axis(scores, kept, 1), axis=1), 1)


def nearest_buckets(vectors: np.ndarray, table: int, hashes: int, probes: int) -> np.ndarray:
    """The ``probes`` buckets of a table that are nearest to each vector, nearest first. A bucket is a signed
    axis, or with two ``hashes`` a pair of them."""
    axes = signed_axes(vectors, table, 0)
    first = _top(axes, min(probes, axes.shape[1]))
    if hashes == 1:
        return first
    others = signed_axes(vectors, table, 1)
    second = _top(others, first.shape[1])
    # The pair of the i-th and j-th nearest axes has at least i * j - 1 pairs before it.
    rank = np.arange(1, first.shape[1] + 1)
    i, j = np.nonzero(rank[:, None] * rank <= probes)
    sums = np.take_along_axis(axes, first, 1)[:, i] + np.take_along_axis(others, second, 1)[:, j]
    return np.take_along_axis(first[:, i].astype(np.int64) * axes.shape[1] + second[:, j], _top(sums, min(probes, len(i))), 1)


def probes_to_find(queries: np.ndarray, rows: np.ndarray, tables: int) -> np.ndarray:
    """For each query and the row beside it, how many buckets of each table must be probed until one of
    the tables gives the row: with one hash a table, and with two."""
    least = np.full((len(queries), 2), np.iinfo(np.int64).max)
    at = np.arange(len(queries))
    for table in range(tables):
        one, two = (signed_axes(queries, table, number) for number in (0, 1))
        own_one, own_two = (one[at, signed_axes(rows, table, 0).argmax(axis=1)], two[at, signed_axes(rows, table, 1).argmax(axis=1)])
        least[:, 0] = np.minimum(least[:, 0], 1 + (one > own_one[:, None]).sum(axis=1))
        two.sort(axis=1)
        # Rounding must not count the pair itself as nearer than itself.
        bound = (own_one + own_two)[:, None] - one + 1e-12
        nearer = [two.shape[1] * len(b) - np.searchsorted(t, b, "right").sum() for t, b in zip(two, bound, strict=True)]
        least[:, 1] = np.minimum(least[:, 1], 1 + np.array(nearer, np.int64))
    return least


def _width(size: int, lift: bool) -> int:
    """The power of two that holds a vector and, with ``lift``, one more coordinate."""
    return 1 << max(1, (size + lift - 1).bit_length())


def _directions(vectors: pa.Array, lift: bool, scales: np.ndarray) -> np.ndarray:
    """Vectors of one size as rows of their padded width.

    With ``lift``, a coordinate is added that brings a vector to the length in ``scales``; the largest inner
    product with a query is then the smallest angle to it. Where the scale is NaN that coordinate is 0.
    """
    given = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    known = ~np.isnan(scales)
    # Only the direction counts, so very long and very short vectors are brought near 1 first.
    given = given / np.where(known, scales, np.abs(given).max(axis=1))[:, None]
    rows = np.zeros((len(given), _width(given.shape[1], lift)))
    rows[:, : given.shape[1]] = given
    if lift:
        rows[:, given.shape[1]] = np.where(known, np.sqrt(np.maximum(1 - (given**2).sum(axis=1), 0)), 0)
    return rows


@dataclass(frozen=True)
class Plan:
    """How vectors of one size are searched: whether they are lifted, the hashes a table and the buckets probed."""

    lift: bool
    hashes: int = 1
    probes: int = 1


def _by_size(vectors: pa.Array, most: int = 1024) -> Iterator[tuple[int, np.ndarray]]:
    """Each vector size of a batch with the places of at most ``most`` of its vectors at a time."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes).tolist():
        places = np.flatnonzero(sizes == size)
        for at in range(0, len(places), most):
            yield size, places[at : at + most]


def _buckets_column(vector: Column, scale: Column, plans: dict[int, Plan], tables: int, probe: bool) -> Column:
    """``array<bigint>``: the bucket of a vector in every table, or with ``probe`` all buckets that a query reads."""

    @F.arrow_udf("array<bigint>")
    def buckets(vectors: pa.Array, scales: pa.Array) -> pa.Array:
        lengths = scales.to_numpy(zero_copy_only=False).astype(float)
        found = np.empty(len(vectors), object)
        for size, at in _by_size(vectors, 256):
            plan = plans[size]
            rows = _directions(vectors.take(pa.array(at)), plan.lift, lengths[at])
            count = (2 * rows.shape[1]) ** plan.hashes
            own = [nearest_buckets(rows, t, plan.hashes, plan.probes if probe else 1) + t * count for t in range(tables)]
            for i, row in zip(at, np.concatenate(own, axis=1), strict=True):
                found[i] = row
        return pa.array(found, pa.list_(pa.int64()))

    return buckets(vector, scale)


def _sampled(asked: DataFrame, count: int) -> DataFrame:
    """About ``count`` queries of each vector size, or all if there are no more, chosen by a hash of their ids."""
    counts = asked.groupBy("size").agg(F.count("*").alias("queries"))
    chance = F.pmod(F.xxhash64(F.lit("fit"), "vec_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return asked.join(counts, "size").where(chance * F.col("queries") < count).select("vec_id", "vector", "size")


def _fitted_plans(
    truth: DataFrame, asked: DataFrame, rows: DataFrame, plans: dict[int, Plan], sizes: Mapping[int, int], tables: int, recall: float, send_rows: int
) -> dict[int, Plan]:
    """The cheapest plan for each vector size that finds the share ``recall`` of the true neighbours in ``truth``.

    A query costs each bucket that it is sent to as much as ``send_rows`` comparisons, and one more for each row
    there. Large tables therefore get two hashes and small ones one. ``sizes`` has the number of rows of each size.
    """
    pairs = (
        truth.select("query_id", "vec_id")
        .join(asked.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "size"), "query_id")
        .join(rows.select("vec_id", "vector", "size", "scale"), ["vec_id", "size"])
    )

    @F.arrow_udf("array<bigint>")
    def needed(queries: pa.Array, vectors: pa.Array, scales: pa.Array) -> pa.Array:
        lengths = scales.to_numpy(zero_copy_only=False).astype(float)
        found = np.empty(len(vectors), object)
        for size, at in _by_size(vectors):
            taken, lift = pa.array(at), plans[size].lift
            asked_rows = _directions(queries.take(taken), lift, np.full(len(at), np.nan))
            for i, row in zip(at, probes_to_find(asked_rows, _directions(vectors.take(taken), lift, lengths[at]), tables), strict=True):
                found[i] = row
        return pa.array(found, pa.list_(pa.int64()))

    needs = pairs.select("size", needed("query", "vector", "scale").alias("needed"))
    fitted = dict(plans)
    for size, *probes in needs.groupBy("size").agg(*[F.percentile(F.col("needed")[i], recall) for i in (0, 1)]).collect():
        width, best = 2 * _width(size, plans[size].lift), np.inf
        for hashes, count in enumerate((math.ceil(p) for p in probes), 1):
            cost = count * (send_rows + sizes[size] / width**hashes)
            if cost < best and (hashes == 1 or count <= _MOST_PAIRS):
                best, fitted[size] = cost, Plan(plans[size].lift, hashes, count)
    return fitted


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest rows of one block for each of its queries, ties to the smaller id."""
    found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "score": np.empty(0)})]
    ids = rows["vec_id"].to_numpy()
    matrix = np.stack(rows["vector"].to_numpy()) if len(rows) else np.empty((0, 1))
    for at in range(0, len(queries) if len(rows) else 0, 256):
        part = queries.iloc[at : at + 256]
        asked = np.stack(part["vector"].to_numpy())
        scores = asked @ matrix.T
        # One more than k, as the query itself may be among them; ties with the last one stay.
        last = max(0, len(ids) - k - 1)
        least = np.partition(scores, last, axis=1)[:, last]
        query, row = np.nonzero(scores >= least[:, None] - 1e-9)
        # Summed alike for every pair, so equal vectors get equal scores.
        exact = (asked[query] * matrix[row]).sum(axis=1)
        found.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query], "vec_id": ids[row], "score": exact}))
    near = pd.concat(found)
    near = near[near["query_id"] != near["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return near.groupby("query_id").head(k)


def _search(asked: DataFrame, rows: DataFrame, cell: list[str], k: int, block_rows: int) -> DataFrame:
    """``(query_id, vec_id, score, rank)``: the ``k`` nearest rows of each query among those that share a
    cell with it. Both sides have ``vec_id``, ``vector`` and the columns of ``cell``."""

    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*cell).agg(F.ceil(F.count("*") / block_rows).cast("int").alias(name))

    # Only cells of several blocks are looked up, and there is at most one for every ``block_rows`` rows sent.
    both = blocks(rows, "row_blocks").join(blocks(asked, "query_blocks"), cell)
    sizes = F.broadcast(both.where("row_blocks > 1 or query_blocks > 1"))

    def spread(side: DataFrame, own: str, other: str, own_blocks: str, other_blocks: str) -> DataFrame:
        """Each row in one block of its own side, repeated for every block of the other side."""
        own_count, other_count = (F.coalesce(F.col(name), F.lit(1)) for name in (own_blocks, other_blocks))
        return side.join(sizes, cell, "left").select(
            "vec_id", "vector", *cell,
            F.pmod(F.xxhash64("vec_id"), own_count).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), other_count - 1)).alias(other),
        )

    keys = [*cell, "row_block", "query_block"]
    near = (
        spread(asked, "query_block", "row_block", "query_blocks", "row_blocks")
        .groupBy(*keys)
        .cogroup(spread(rows, "row_block", "query_block", "row_blocks", "query_blocks").groupBy(*keys))
        .applyInPandas(lambda q, r: _best(q, r, k), "query_id bigint, vec_id bigint, score double")
    )
    once = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    tables: int = 16,
    recall: float = 0.95,
    fit_queries: int = 128,
    send_rows: int = 1000,
    block_rows: int = 20_000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` other rows with the largest
    inner product, out of those that share a bucket with it; nearest first, ties to the smaller id. A
    query that finds fewer than ``k`` there is compared with all rows.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors are compared with those of their own size.
    Vectors that are null or zero, or that hold a null or non-finite number, take no part, nor do rows
    without id. Rows are hashed in bands of similar length, each with a scale of its own, and queries
    probe every band, so a few very long vectors do not crowd the others into one bucket. Of equal
    vectors the ``k + 1`` smallest ids are indexed, which is all that a result can name. Buckets of more
    than ``block_rows`` rows or queries are searched in blocks.

    The buckets that a query probes are fitted: about ``fit_queries`` queries of each vector size are first
    compared with all rows, and the fewest probes are taken that find the share ``recall`` of their neighbours.
    Neighbours are nearer in larger tables, so a query is compared with a smaller share of them. Buckets are
    single axes until comparing their rows costs more than sending queries to pairs of axes instead, where
    sending a query once counts as ``send_rows`` comparisons.
    """
    spark = vectors.sparkSession
    numbers = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("is_query"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = bind(
        F.array_max(F.transform("vector", F.abs)),
        lambda top: top * F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + (x / top) * (x / top))),
    )
    # Lengths in a band differ by a factor of at most the square root of 2; unit vectors lie mid-band.
    usable = (
        numbers.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
        .withColumn("size", F.size("vector"))
        .withColumn("length", length)
        .withColumn("band", F.round(2 * F.log2("length")).cast("int"))
    )
    found = usable.groupBy("size", "band").agg(F.max("length").alias("scale"), F.min("length").alias("shortest"), F.count("*").alias("rows")).collect()
    lifted = {b["size"] for b in found if b["shortest"] < 0.999 * b["scale"]}
    bands = F.broadcast(
        spark.createDataFrame([(b["size"], b["band"], b["scale"]) for b in found], "size int, band int, scale double")
    )
    kinds = F.broadcast(bands.groupBy("size").agg(F.collect_list("band").alias("bands")))

    copies = Window.partitionBy("vector").orderBy("vec_id")
    indexed = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).join(bands, ["size", "band"])
    path = scratch_path(spark, "neighbours")
    indexed.select("vec_id", "vector", "size", "band", "scale").write.parquet(f"{path}/rows")
    usable.where("is_query").select("vec_id", "vector", "size").join(kinds, "size").write.parquet(f"{path}/queries")
    rows, asked = (spark.read.parquet(f"{path}/{side}") for side in ("rows", "queries"))
    sizes = Counter()
    for b in found:
        sizes[b["size"]] += b["rows"]
    truth = _search(_sampled(asked, fit_queries), rows.select("vec_id", "vector", "size"), ["size"], k, block_rows)
    plans = _fitted_plans(truth, asked, rows, {size: Plan(size in lifted) for size in sizes}, sizes, tables, recall, send_rows)

    read = _buckets_column(F.col("vector"), F.lit(None).cast("double"), plans, tables, True)
    near = _search(
        asked.withColumn("bucket", F.explode(read)).withColumn("band", F.explode("bands")),
        rows.withColumn("bucket", F.explode(_buckets_column(F.col("vector"), F.col("scale"), plans, tables, False))),
        ["size", "band", "bucket"], k, block_rows,
    )
    near.write.parquet(f"{path}/near")
    near = spark.read.parquet(f"{path}/near")
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = asked.join(full, "vec_id", "left_anti").select("vec_id", "vector", "size")
    if not short.isEmpty():
        whole = _search(short, rows.select("vec_id", "vector", "size"), ["size"], k, block_rows)
        near = near.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(whole)
    return near.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth vector id."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
