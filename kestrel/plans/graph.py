"""Link-graph jobs over ``link_lines`` (line_no, line: "src dst")."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import graph, structure
from kestrel.operators.components import connected_components
from kestrel.sources.tables import read_table


def edges_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct parsed edges of the link graph."""
    return graph.distinct_edges(graph.parse_edge_lines(read_table(spark, tables_dir, "link_lines")))


def adjacency_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source vertex with its distinct neighbours."""
    return graph.adjacency_lists(edges_of(spark, tables_dir))


def skipped_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many edge-list lines were skipped, per reason."""
    return graph.skipped_line_counts(graph.parse_edge_lines(read_table(spark, tables_dir, "link_lines")))


def degree_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In- and out-degree of every vertex."""
    return graph.degrees(edges_of(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str, rounds: int = 1) -> DataFrame:
    """Rank of link-graph vertices after ``rounds`` rounds (default one).

    The parsed, de-duplicated edges are persisted so parsing runs once for
    the out-degrees and the edge table.
    """
    edges = edges_of(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return graph.pagerank(edges, rounds=rounds)
    finally:
        edges.unpersist()


def transitive_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of vertices joined by a directed path."""
    return graph.transitive_closure(edges_of(spark, tables_dir))


# DuckDB: distinct edges of the link lines.
DUCK_EDGES = """
edges AS (
  SELECT DISTINCT f[1] AS src, f[2] AS dst FROM (
    SELECT regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f,
           regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s
    FROM link_lines)
  WHERE s <> '' AND NOT starts_with(s, '#') AND len(f) >= 2)
"""

ADJACENCY_LIST_SQL = f"""
WITH {DUCK_EDGES}
SELECT src, list_sort(list(dst)) AS neighbours FROM edges GROUP BY src
"""

DEGREE_STATS_SQL = f"""
WITH {DUCK_EDGES}
SELECT vertex, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM (
  SELECT src AS vertex, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
GROUP BY vertex
"""

PAGERANK_SQL = f"""
WITH {DUCK_EDGES},
deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)
SELECT e.dst AS vertex, 0.15 + 0.85 * sum(1.0 / deg.d) AS rank
FROM edges e JOIN deg ON e.src = deg.src GROUP BY e.dst
"""

SKIPPED_LINKS_SQL = """
SELECT CASE WHEN s = '' THEN 'blank' WHEN starts_with(s, '#') THEN 'comment' ELSE 'too_few_fields' END AS skip_reason,
       count(*) AS lines
FROM (SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s,
             regexp_split_to_array(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS f
      FROM link_lines)
WHERE s = '' OR starts_with(s, '#') OR len(f) < 2
GROUP BY 1
"""

TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE {DUCK_EDGES.strip()},
tc(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT tc.src, edges.dst FROM tc JOIN edges ON tc.dst = edges.src)
SELECT src, dst FROM tc
"""


def components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The connected part of every vertex, ignoring link direction, named by its smallest vertex."""
    parts = connected_components(edges_of(spark, tables_dir), "src", "dst")
    sizes = parts.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    return parts.join(sizes, "component").select(F.col("node").alias("vertex"), "component", "vertices")


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of each vertex whose members all reach each other along the links, and the group's size."""
    groups = structure.strong_components(edges_of(spark, tables_dir))
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    return groups.join(sizes, "component").select("vertex", "component", "vertices")


STRONG_COMPONENTS_SQL = f"""
WITH RECURSIVE {DUCK_EDGES.strip()},
tc(src, dst) AS (SELECT src, dst FROM edges UNION SELECT tc.src, edges.dst FROM tc JOIN edges ON tc.dst = edges.src),
groups AS (
  SELECT vertex, least(vertex, coalesce(min(b.src), vertex)) AS component
  FROM (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges)
  LEFT JOIN (SELECT x.src, x.dst FROM tc x JOIN tc y ON x.src = y.dst AND x.dst = y.src) b ON b.dst = vertex
  GROUP BY vertex)
SELECT vertex, component, count(*) OVER (PARTITION BY component) AS vertices FROM groups
"""


def triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Triangles at every vertex, and how closely its neighbours are linked."""
    return structure.triangle_counts(edges_of(spark, tables_dir))


DUCK_NEIGHBOURS = """
near AS (SELECT src AS v, dst AS w FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
nodes AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges)
"""

TRIANGLES_SQL = f"""
WITH {DUCK_EDGES.strip()}, {DUCK_NEIGHBOURS},
corners AS (
  SELECT a.v, count(*) AS n FROM near a JOIN near b ON a.w = b.v JOIN near c ON c.v = b.w AND c.w = a.v
  WHERE b.v < b.w GROUP BY a.v)
SELECT vertex, count(w) AS neighbours, coalesce(any_value(n), 0) AS triangles,
       CASE WHEN count(w) > 1 THEN coalesce(any_value(n), 0) / (count(w) * (count(w) - 1) / 2) END AS clustering
FROM nodes LEFT JOIN near ON near.v = vertex LEFT JOIN corners ON corners.v = vertex GROUP BY vertex
"""


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each vertex lies in a densely linked core."""
    return structure.core_numbers(edges_of(spark, tables_dir))
