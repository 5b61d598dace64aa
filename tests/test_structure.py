"""Triangles, cores and strongly connected groups against plain versions on made-up graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from kestrel.operators import structure
from kestrel.operators.structure import core_numbers, strong_components, triangle_counts


def _graph(seed: int) -> list[tuple[str, str]]:
    """A hub, cycles, a long path, a dense core and random edges; one vertex has only a self-loop."""
    rnd = random.Random(seed)
    edges = [(str(rnd.randint(1, 60)), str(rnd.randint(1, 60))) for _ in range(60)]
    edges += [(str(i), "1") for i in range(2, 90)] + [(str(i), str(i + 1)) for i in range(100, 120)] + [("110", "105"), ("120", "118")]
    edges += [(f"d{a}", f"d{b}") for a, b in combinations(range(6), 2)] + [("d0", "x"), ("x", "y"), ("z", "z"), ("07", "7")]
    return edges + edges[:5]


def _reach(edges: list[tuple[str, str]], start: str) -> set[str]:
    found, waiting = {start}, [start]
    while waiting:
        at = waiting.pop()
        new = {b for a, b in edges if a == at} - found
        found |= new
        waiting += new
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_structure_matches_plain_versions(spark, seed):
    _check_structure(spark, seed)


def test_structure_with_spread_vertices(spark, monkeypatch):
    monkeypatch.setattr(structure, "_MANY_LINKS", 10)
    _check_structure(spark, 3)


def _check_structure(spark, seed):
    edges = _graph(seed)
    nodes = {v for edge in edges for v in edge}
    near = {v: {b if a == v else a for a, b in edges if v in (a, b) and a != b} for v in nodes}
    frame = spark.createDataFrame(edges, "src string, dst string")

    found = {r["vertex"]: (r["neighbours"], r["triangles"], r["clustering"]) for r in triangle_counts(frame).collect()}
    corners = {v: sum(b in near[a] for a, b in combinations(near[v], 2)) for v in nodes}
    pairs = {v: len(near[v]) * (len(near[v]) - 1) / 2 for v in nodes}
    assert found == {v: (len(near[v]), corners[v], corners[v] / pairs[v] if pairs[v] else None) for v in nodes}

    core, k, kept = dict.fromkeys(nodes, 0), 0, set(nodes)
    while kept:
        weak = {v for v in kept if len(near[v] & kept) <= k}
        core.update(dict.fromkeys(weak, k))
        kept -= weak
        k += not weak
    assert {r["vertex"]: (r["neighbours"], r["core"]) for r in core_numbers(frame).collect()} == {v: (len(near[v]), core[v]) for v in nodes}

    reach = {v: _reach(edges, v) for v in nodes}
    want = {v: min(w for w in reach[v] if v in reach[w]) for v in nodes}
    assert dict(map(tuple, strong_components(frame).collect())) == want


def test_empty_graph(spark):
    frame = spark.createDataFrame([], "src string, dst string")
    assert [job(frame).count() for job in (triangle_counts, core_numbers, strong_components)] == [0, 0, 0]


def test_links_off_every_cycle_are_left_out_of_the_rounds(spark, monkeypatch):
    followed = []
    least_ends = structure._least_ends
    monkeypatch.setattr(structure, "_least_ends", lambda links: followed.append({tuple(r) for r in links.collect()}) or least_ends(links))
    edges = [("a", "b"), ("b", "a"), ("b", "sink"), ("source", "a"), ("source", "sink")]
    found = dict(map(tuple, strong_components(spark.createDataFrame(edges, "src string, dst string")).collect()))
    assert found == {"a": "a", "b": "a", "sink": "sink", "source": "source"}
    assert followed == [{("a", "b"), ("b", "a")}]


def test_only_vertices_with_many_links_are_copied(spark, monkeypatch):
    monkeypatch.setattr(structure, "_MANY_LINKS", 10)
    seen = []
    copies = structure._copies
    monkeypatch.setattr(structure, "_copies", lambda values, busy: seen.append(copies(values, busy).count()) or copies(values, busy))
    edges = [(str(i), "hub") for i in range(20)]
    found = core_numbers(spark.createDataFrame(edges, "src string, dst string"))
    assert {r["core"] for r in found.collect()} == {1}
    assert set(seen) == {20 + structure.SALTS}
