"""The structure of a link graph: triangles, cores and strongly connected groups.

Links are kept hash-partitioned by (vertex, salt). The salt is 0, but for a vertex with very many links it is a hash
of the other end, which spreads them over ``SALTS`` tasks. So in each round one value per vertex moves, and ``SALTS`` copies
of it only for those few vertices. Rounds cut their lineage with ``DataFrame.checkpoint`` and go on until one changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kestrel.session import ensure_checkpoint_dir

SALTS = 8
# A vertex with more links than this is spread over several tasks.
_MANY_LINKS = 10_000


def vertices(edges: DataFrame) -> DataFrame:
    """Every ``vertex`` that an edge (src, dst) starts from or leads to."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def neighbour_links(edges: DataFrame) -> DataFrame:
    """``(vertex, other)`` in both directions for each two different vertices that an edge joins."""
    apart = edges.where("src <> dst")
    return apart.select(F.inline(F.array(F.struct(F.col("src").alias("vertex"), F.col("dst").alias("other")), F.struct(F.col("dst").alias("vertex"), F.col("src").alias("other"))))).distinct()


def _spread(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links (vertex, other), cached where the values of their ``vertex`` will be sent to, and the vertices that are spread.

    ``links`` is read twice. The spread vertices are few: each has over ``_MANY_LINKS`` links.
    """
    ensure_checkpoint_dir(links.sparkSession)
    busy = links.groupBy("vertex").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _MANY_LINKS).select("vertex", F.lit(SALTS).alias("salts")).checkpoint()
    salt = F.when(F.col("salts").isNull(), 0).otherwise(F.pmod(F.xxhash64("other"), F.lit(SALTS))).cast("int")
    salted = links.join(F.broadcast(busy), "vertex", "left").select("vertex", "other", *[c for c in links.columns if c not in ("vertex", "other")], salt.alias("salt"))
    return salted.repartition("vertex", "salt").persist(StorageLevel.MEMORY_AND_DISK), busy


def _copies(values: DataFrame, busy: DataFrame) -> DataFrame:
    """``(vertex, value, salt)``: each value once for every task that holds links of its vertex."""
    salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)
    return values.join(F.broadcast(busy), "vertex", "left").select("vertex", "value", F.explode(salts).alias("salt"))


def _seen_by_others(links: DataFrame, values: DataFrame, busy: DataFrame) -> DataFrame:
    """``(vertex, value)`` for each link: its other end, with the value of the vertex that it leads from."""
    return links.join(_copies(values, busy), ["vertex", "salt"]).select(F.col("other").alias("vertex"), "value")


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``(vertex, neighbours, triangles, clustering)`` for every vertex, ignoring the direction of edges.

    Every link leads from its end with fewer neighbours to the one with more. Then no vertex has over
    sqrt(2 * links) links that lead away, and only those are paired: a vertex with very many neighbours never pairs them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    links, busy = _spread(neighbour_links(edges))
    try:
        degrees = links.groupBy("vertex").agg(F.count(F.lit(1)).alias("value"))
        end = F.struct(F.col("value").alias("degree"), "vertex")
        # Both directions of a link meet here, each with the degree of its own vertex.
        rising = (
            links.join(_copies(degrees, busy), ["vertex", "salt"])
            .groupBy(F.least("vertex", "other").alias("a"), F.greatest("vertex", "other").alias("b"))
            .agg(F.min(end).alias("low"), F.max(end).alias("high"))
            .select("low", "high")
            .checkpoint()
        )
        wedges = rising.select("low", F.col("high").alias("near")).join(rising.select("low", F.col("high").alias("far")), "low").where("near < far")
        closed = wedges.join(rising.select(F.col("low").alias("near"), F.col("high").alias("far")), ["near", "far"])
        corners = closed.select(F.explode(F.array("low.vertex", "near.vertex", "far.vertex")).alias("vertex"))
        triangles = corners.groupBy("vertex").agg(F.count(F.lit(1)).alias("triangles")).checkpoint()
        found = vertices(edges).join(degrees, "vertex", "left").join(triangles, "vertex", "left").checkpoint()
    finally:
        links.unpersist()
    neighbours, count = F.coalesce("value", F.lit(0)), F.coalesce("triangles", F.lit(0))
    clustering = F.when(neighbours > 1, count / (neighbours * (neighbours - 1) / 2))
    return found.select("vertex", neighbours.alias("neighbours"), count.alias("triangles"), clustering.alias("clustering"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``(vertex, neighbours, core)`` for every vertex, ignoring the direction of edges.

    The core number is the largest k for which the vertex belongs to a set whose members each have k neighbours in it.
    Each vertex starts with its number of neighbours and lowers it, round by round, to the largest k for which k of
    its neighbours still stand at k or more; where nothing falls any further, the numbers are the cores. Neighbours
    are counted per value, so a vertex never gathers them.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    links, busy = _spread(neighbour_links(edges))
    try:
        degrees = links.groupBy("vertex").agg(F.count(F.lit(1)).alias("value")).checkpoint()
        values, before = degrees, None
        while True:
            counts = _seen_by_others(links, values, busy).groupBy("vertex", "value").agg(F.count(F.lit(1)).alias("n"))
            at_least = F.sum("n").over(Window.partitionBy("vertex").orderBy(F.desc("value")))
            state = Observation()
            values = (
                counts.select("vertex", F.least("value", at_least).alias("value"))
                .groupBy("vertex")
                .agg(F.max("value").alias("value"))
                .observe(state, F.sum("value").alias("total"))
                .checkpoint()
            )
            if state.get["total"] == before:
                break
            before = state.get["total"]
    finally:
        links.unpersist()
    cores = degrees.withColumnRenamed("value", "neighbours").join(values, "vertex")
    return vertices(edges).join(cores, "vertex", "left").select(
        "vertex", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), F.coalesce("value", F.lit(0)).cast("int").alias("core")
    )


def _least_ends(edges: DataFrame) -> DataFrame:
    """``(vertex, from, to)``: the smallest vertex from which a path of ``edges`` (vertex, other) leads to each vertex, and
    the smallest one that a path from it leads to; each vertex reaches itself."""
    both = edges.select(F.inline(F.array(F.struct("vertex", "other", F.lit(True).alias("onward")), F.struct(F.col("other").alias("vertex"), F.col("vertex").alias("other"), F.lit(False).alias("onward")))))
    links, busy = _spread(both)
    try:
        start = F.struct(F.col("vertex").alias("from"), F.col("vertex").alias("to"))
        values = links.select("vertex").distinct().select("vertex", start.alias("value"), F.lit(True).alias("fell")).checkpoint()
        while True:
            # What a vertex offered before is known to its neighbours, so only those whose value fell offer it.
            offered = (
                links.join(_copies(values.where("fell"), busy), ["vertex", "salt"])
                .groupBy(F.col("other").alias("vertex"))
                .agg(F.min(F.when(F.col("onward"), F.col("value.from"))).alias("before"), F.min(F.when(~F.col("onward"), F.col("value.to"))).alias("behind"))
            )
            # NULLs are skipped, so a vertex that is offered nothing keeps what it has.
            lower = F.struct(F.least("value.from", "before").alias("from"), F.least("value.to", "behind").alias("to"))
            state = Observation()
            values = (
                values.join(offered, "vertex", "left")
                .select("vertex", lower.alias("lower"), (lower != F.col("value")).alias("fell"))
                .observe(state, F.count(F.when(F.col("fell"), 1)).alias("fell"))
                .select("vertex", F.col("lower").alias("value"), "fell")
                .checkpoint()
            )
            if not state.get["fell"]:
                return values.select("vertex", "value.*")
    finally:
        links.unpersist()


def _between_passed(links: DataFrame) -> DataFrame:
    """The links (vertex, other) without those from a vertex that none leads to, or to one that none leads from.

    No such link lies on a cycle.
    """
    led_to = links.select(F.col("other").alias("vertex")).distinct()
    led_from = links.select(F.col("vertex").alias("other")).distinct()
    return links.join(led_to, "vertex", "left_semi").join(led_from, "other", "left_semi").select("vertex", "other")


def strong_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)``: groups of vertices that all reach each other, named by their smallest vertex.

    Each round finds for every vertex the smallest one that reaches it and the smallest one that it reaches. Where both are
    the same, they and the vertex reach each other, and the group is known. Vertices of one group agree in both, so only
    links between undecided vertices that agree go into the next round; without any such link, a vertex is a
    group of its own. A round takes as many steps as the longest of the shortest paths that it follows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.checkpoint()
    known = vertices(edges).select("vertex", F.lit(None).cast("string").alias("component")).checkpoint()
    left = edges.where("src <> dst").select(F.col("src").alias("vertex"), F.col("dst").alias("other")).distinct()
    left = _between_passed(left).checkpoint()
    while not left.isEmpty():
        ends = _least_ends(left)
        found = ends.where(F.col("from") == F.col("to")).select("vertex", F.col("from").alias("found"))
        known = known.join(found, "vertex", "left").select("vertex", F.coalesce("component", "found").alias("component")).checkpoint()
        open_ends = ends.where(F.col("from") != F.col("to")).select("vertex", F.struct("from", "to").alias("value"))
        links, busy = _spread(left)
        try:
            # Each link meets the values of both its ends: one comes with the link, the other by a look at its target.
            starts = links.join(_copies(open_ends, busy), ["vertex", "salt"]).select("vertex", "other", "value")
            left = starts.join(open_ends.select(F.col("vertex").alias("other"), "value"), ["other", "value"]).select("vertex", "other")
            left = _between_passed(left).checkpoint()
        finally:
            links.unpersist()
    return known.select("vertex", F.coalesce("component", "vertex").alias("component"))
