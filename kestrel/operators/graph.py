"""Graph jobs over a directed edge table ``(src, dst)``: parsing, degrees,
PageRank and transitive closure.

The iterative jobs keep the edge table hash-partitioned by ``src`` and
persisted, so each round shuffles only the per-vertex state, and they cut
lineage with ``DataFrame.checkpoint`` into the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def parse_edge_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Classify each edge-list line and extract ``src``/``dst`` text.

    Leading and trailing white space is removed and the rest split on runs of
    white space. ``skip_reason`` is ``blank``, ``comment`` or ``too_few_fields``
    for skipped lines and NULL for edges; fields after the second are ignored.
    """
    stripped = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    fields = F.split(stripped, r"\s+", -1)
    reason = (
        F.when(stripped == "", F.lit("blank"))
        .when(stripped.startswith("#"), F.lit("comment"))
        .when(F.size(fields) < 2, F.lit("too_few_fields"))
    )
    return lines.select(
        reason.alias("skip_reason"),
        F.get(fields, 0).alias("src"),
        F.get(fields, 1).alias("dst"),
    )


def distinct_edges(parsed: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` edges of parsed lines; self-loops stay."""
    return parsed.where(F.col("skip_reason").isNull()).select("src", "dst").distinct()


def skipped_line_counts(parsed: DataFrame) -> DataFrame:
    """Number of skipped lines per reason."""
    return (
        parsed.where(F.col("skip_reason").isNotNull())
        .groupBy("skip_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each source vertex with its distinct neighbours sorted ascending."""
    return edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("neighbours"))


def degrees(edges: DataFrame) -> DataFrame:
    """In- and out-degree per vertex in one shuffle of partial counts."""
    ends = edges.select(
        F.col("src").alias("vertex"), F.lit(1).alias("o"), F.lit(0).alias("i")
    ).unionByName(edges.select(F.col("dst").alias("vertex"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy("vertex").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def pagerank(
    edges: DataFrame,
    rounds: int = 1,
    damping: float = 0.85,
    checkpoint_every: int = 4,
    salt_buckets: int = 8,
) -> DataFrame:
    """Fixed-round rank: ``(1 - damping) + damping * sum(rank(u) / outdeg(u))``.

    Every vertex with an out-edge starts at 1.0. After a round only vertices
    that received a contribution keep a rank; rank sent to a vertex without
    out-edges stops there, and nothing is normalized. Returns ``(vertex, rank)``.

    The edge table is persisted once, hash-partitioned by (source, salt) where
    the salt is a hash of the target, so a source with a huge out-degree is
    spread over ``salt_buckets`` tasks. Each round only the ranks move: they
    are replicated once per salt and joined to the edges in place, and the
    contributions are summed with a partial aggregate before their shuffle.
    """
    if rounds < 0:
        raise ValueError("rounds must be >= 0")
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).persist(StorageLevel.MEMORY_AND_DISK)
    salt = F.pmod(F.xxhash64("dst"), F.lit(salt_buckets)).cast("int")
    links = (
        edges.withColumn("salt", salt)
        .repartition("src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # Every rank starts at 1, so the first shares need no join.
    shares = out_degree.select("src", (F.lit(1.0) / F.col("out_degree")).alias("share"))
    ranks = out_degree.select(F.col("src").alias("vertex"), F.lit(1.0).alias("rank"))
    salts = F.sequence(F.lit(0), F.lit(salt_buckets - 1))
    try:
        for done in range(1, rounds + 1):
            # Each vertex divides its rank once; the edges never meet the out-degrees.
            if done > 1:
                share = (F.col("rank") / F.col("out_degree")).alias("share")
                shares = ranks.withColumnRenamed("vertex", "src").join(out_degree, "src").select("src", share)
            spread = shares.select("src", F.explode(salts).alias("salt"), "share")
            contributions = links.join(spread, ["src", "salt"]).select("dst", "share")
            ranks = contributions.groupBy("dst").agg(
                (F.lit(1.0 - damping) + F.lit(damping) * F.sum("share")).alias("rank")
            ).withColumnRenamed("dst", "vertex")
            if done % checkpoint_every == 0 and done < rounds:
                ranks = ranks.checkpoint(eager=True)
        if rounds == 0:
            return ranks
        return ranks.checkpoint(eager=True)
    finally:
        links.unpersist()
        out_degree.unpersist()


class ClosureLimitExceeded(RuntimeError):
    """The closure did not reach its fixed point within the allowed rounds."""


def transitive_closure(edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """All pairs ``(src, dst)`` joined by a directed path of one or more edges.

    Each round extends the pairs found in the round before by all known pairs, so the length of the
    paths doubles, and keeps what is new; it stops when a round finds nothing. (A pair whose shortest path has more than n
    edges, where all shorter ones are known, begins with a pair at distance n, which the last round found.) Each
    round's new pairs are checkpointed; the known set is their union. Which side of a join is broadcast follows from
    its measured bytes. With ``max_rounds``, raises ``ClosureLimitExceeded`` rather than return a partial closure.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    known = frontier = edges.select("src", "dst").distinct().checkpoint(eager=True)
    rounds_done = 0
    while max_rounds is None or rounds_done < max_rounds:
        step = known.select(F.col("src").alias("mid"), F.col("dst").alias("next"))
        extended = frontier.join(step, frontier["dst"] == step["mid"]).select("src", F.col("next").alias("dst")).distinct()
        # New pairs are counted while the checkpoint writes them, so a round is one job.
        counted = Observation(f"closure-round-{rounds_done + 1}")
        frontier = (
            extended.join(known, ["src", "dst"], "left_anti")
            .observe(counted, F.count(F.lit(1)).alias("rows"))
            .checkpoint(eager=True)
        )
        if counted.get["rows"] == 0:
            return known
        rounds_done += 1
        known = known.unionByName(frontier)
    raise ClosureLimitExceeded(f"no fixed point after {max_rounds} rounds")
