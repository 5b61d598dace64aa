"""Removal of passages that earlier documents hold, against brute force on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from kestrel.llm.passages import remove_known_passages, window_marks


def _text(rnd: random.Random, words: int, letters: str = "abcdé") -> str:
    return " ".join("".join(rnd.choice(letters) for _ in range(rnd.randint(1, 4))) for _ in range(words))


def _expected(rows: list[tuple], window: int) -> list[tuple]:
    first: dict[tuple, float] = {}
    split = [(float("inf") if i is None else i, (t or "").split()) for i, t in rows]
    for i, words in split:
        for at in range(len(words) - window + 1):
            run = tuple(words[at : at + window])
            first[run] = min(first.get(run, float("inf")), i)
    out = []
    for (doc, _), (i, words) in zip(rows, split, strict=True):
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < i:
                gone |= set(range(at, at + window))
        out.append((str(doc), len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Shared passages, copies, periodic and repeated texts, missing and repeated ids."""
    rnd = random.Random(11)
    shared = [_text(rnd, n) for n in (49, 50, 51, 80, 400)]
    rows = [(i, f"{_text(rnd, rnd.randint(0, 90))} \t{rnd.choice(shared)}\n{_text(rnd, rnd.randint(0, 90))} ") for i in range(-20, 60)]
    rows += [(i, _text(rnd, 200, "a")) for i in range(60, 70)]
    rows += [(70, "x y " * 200), (71, "x y " * 90), (72, "y x " * 60 + "z"), (73, "w " * 300), (74, "w " * 70 + "v " * 70)]
    rows += [(80, None), (81, ""), (82, " \n "), (None, rows[5][1]), (None, shared[4]), (83, rows[6][1]), (83, rows[6][1]), (7, shared[4])]
    return rows


@pytest.mark.parametrize("window", [50, 5])
def test_passages_match_brute_force(spark, rows, window):
    frame = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id int, text string, name string, row int").repartition(5)
    got = remove_known_passages(frame, window).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_removed"], r["kept"]) for r in got) == _expected(rows, window)


def test_very_long_text_and_empty_table(spark):
    rnd = random.Random(3)
    long = _text(rnd, 400_000)
    words = long.split()
    rows = [(2, long), (1, " ".join(words[200_000:200_100])), (3, " ".join(words[-60:]))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r["doc_id"]: r["n_removed"] for r in remove_known_passages(frame).collect()} == {1: 0, 2: 100, 3: 60}
    assert remove_known_passages(frame.limit(0)).count() == 0


def test_equal_windows_share_a_mark_whatever_stands_around_them():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 40, 90).astype(np.uint64) << np.uint64(20)
    found = []
    for before in range(30):
        names = np.concatenate([rng.integers(0, 3, before).astype(np.uint64), passage, rng.integers(0, 3, 20).astype(np.uint64)])
        places, marks = window_marks(names, np.zeros(len(names), np.int64), 50)
        found.append(marks[(places >= before) & (places <= before + 40)])
    assert all((marks == found[0]).all() for marks in found)
