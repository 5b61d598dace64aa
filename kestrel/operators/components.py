"""Connected components of an undirected graph by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of ``links``; the component is its smallest node.

    Each round joins every node's larger neighbours to its smallest one, then its smaller ones, so the
    graph shrinks to one star for each component in a number of rounds that grows with the logarithm
    of its size. Only minima are gathered for a node, never its neighbours, so a node with very many
    links is no heavy task. Links with a null end are left out; a link of a node to itself only
    names the node.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u is not null and v is not null")
    nodes = ends.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    pairs = ends.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
        large = pairs.select(F.col("v").alias("u"), F.col("u").alias("far")).join(least, "u").select(F.col("far").alias("u"), F.col("least").alias("v"))
        large = large.where("u <> v").distinct()
        nearest = large.groupBy("u").agg(F.min("v").alias("least"))
        small = large.join(nearest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("least").alias("v"))
        state = Observation()
        pairs = (
            small.where("u <> v")
            .distinct()
            .observe(state, F.count("*").alias("links"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("digest"))
            .checkpoint()
        )
        if state.get == before:
            break
        before = state.get
    return nodes.join(pairs.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
