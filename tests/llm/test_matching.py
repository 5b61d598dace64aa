"""Near duplicates, repeats, contamination and licences against brute force on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from kestrel.llm import licenses
from kestrel.llm.decontamination import contamination
from kestrel.llm.repeats import COVER, PERIOD, remove_repeats
from kestrel.llm.simhash import fingerprint, fingerprint_links, near_duplicates

DOCUMENTS = "doc_id int, text string, fingerprint string, passage string"


def _text(rnd: random.Random, words: int) -> str:
    return " ".join("".join(rnd.choice("abcdeé") for _ in range(rnd.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Passages shared between texts and within one, copies, a repeated row, and odd texts."""
    rnd = random.Random(4)
    shared = [_text(rnd, n) for n in (20, 45, 60, 200)]
    rows = [(i, f"{_text(rnd, rnd.randint(0, 60))} {rnd.choice(shared)} {_text(rnd, rnd.randint(0, 60))}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "a"), (103, "ab " * 500), (104, rows[3][1]), (3, rows[3][1]), (105, f"{shared[3]} {shared[3]}"), (None, rows[5][1])]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS)


def test_fingerprint_counts_every_bit():
    words = "To be or not to be or not".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert fingerprint(b"To be or  not\tto be or not", 3) % (1 << 64) == want
    assert fingerprint(b" \n", 3) == 0


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_fingerprint_links_are_complete(spark, distance):
    rnd = random.Random(distance)
    values = {rnd.getrandbits(64) for _ in range(60)}
    for value in list(values):
        values |= {value ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 7))) for _ in range(4)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    found = fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), distance)
    want = {(a, b) for i, a in enumerate(signed) for b in signed[i + 1 :] if ((a ^ b) % (1 << 64)).bit_count() <= distance}
    assert {(r["a"], r["b"]) for r in found.collect()} == want


def test_near_duplicates_group_copies(spark, texts):
    found = near_duplicates(_frame(spark, texts)).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == len(texts)
    assert groups[104] == groups[3] == 3 and groups[None] == 5
    assert groups[100] == groups[101] == 100
    assert near_duplicates(_frame(spark, texts).limit(0)).count() == 0


def test_cover_holds_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeats_match_brute_force(spark, texts):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(d[i : i + 200] for _, d in data for i in range(len(d) - 199))
    want = []
    for doc, d in data:
        removed = np.zeros(len(d), bool)
        for i in range(len(d) - 199):
            removed[i : i + 200] |= seen[d[i : i + 200]] > 1
        want.append((str(doc), np.frombuffer(d, np.uint8)[~removed].tobytes()))
    got = remove_repeats(_frame(spark, texts)).collect()
    assert sorted((str(r["doc_id"]), bytes(r["kept"])) for r in got) == sorted(want)
    assert all(len(r["kept"]) + sum(s["bytes"] for s in r["spans"]) in {len(d) for _, d in data} for r in got)
    assert remove_repeats(_frame(spark, texts).limit(0)).count() == 0


def test_contamination_matches_brute_force(spark, texts):
    words = {i: (t or "").split() for i, t in texts}
    items = [(1, " ".join(words[0][:30])), (2, " ".join(words[7][5:18])), (3, "ab ab"), (4, None), (5, ""), (6, "ABSENT words"), (1, items_text := " ".join(words[9][-14:])), (None, items_text)]
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = (text or "").lower().split()
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if n else 0):
            windows.setdefault(tuple(own[i : i + n]), set()).add(item)
    want = []
    for doc, text in texts:
        own, hit, found = (text or "").split(), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if tuple(own[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(own[i : i + n])]
        want.append((str(doc), len(own), len(hit), sorted(str(x) for x in found if x is not None), 0 < len(own) <= 20 * len(hit)))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    got = contamination(_frame(spark, texts), benchmark).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in got) == sorted(want)
    assert contamination(_frame(spark, texts), benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0


def test_every_known_notice_and_name_is_recognised(spark):
    rows = [(licence, "Some text.\n\n// Copyright (c) 2020 A. Person\n// " + text.replace("\n", "\n// ") + "\n\nmore") for licence, text in licenses.NOTICES]
    rows += [(licence, f"First line\nThis work is licensed under the {name}.\nlast line") for licence, name in licenses.NAMES]
    rows += [(None, None), (None, ""), (None, "We talked about a license."), (None, "license " * 100_000)]
    frame = spark.createDataFrame(rows, "want string, text string")
    for r in frame.select("want", licenses.license_column(F.col("text"))["licenses"].alias("got")).collect():
        assert r["got"] == ([r["want"]] if r["want"] else []), r


def _licences(spark, texts: list[str]) -> list[list[str]]:
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [r["got"] for r in frame.select("i", licenses.license_column(F.col("text"))["licenses"].alias("got")).orderBy("i").collect()]


def test_each_opening_states_each_name_without_another_licence_word(spark):
    verbs = ["Licensed", "Released", "Distributed", "Published", "Available", "Provided"]
    cases = [(licence, f"A text.\n{verb} under {name}.\nMore.") for licence, name in licenses.NAMES for verb in verbs]
    cases += [("CC-BY-4.0", "A text.\nCC BY 4.0\nMore.")]
    assert _licences(spark, [text for _, text in cases]) == [[licence] for licence, _ in cases]
    assert _licences(spark, ["Er kam\nmit\nihr."]) == [[]]


def test_spdx_line_of_every_reported_licence(spark):
    names = sorted({licence for licence, _ in [*licenses.NOTICES, *licenses.NAMES]})
    assert {"GPL-3.0-only", "LGPL-3.0-only", "AGPL-3.0-only", "MPL-2.0", "ISC", "BSD-2-Clause", "Unlicense"} <= set(names)
    assert _licences(spark, [f"/* SPDX-License-Identifier: {name} */\nint x;" for name in names]) == [[name] for name in names]


def test_bsd_notice_that_names_an_organisation(spark):
    notices = dict(licenses.NOTICES)
    rest = notices["BSD-2-Clause"][notices["BSD-2-Clause"].index("This software is provided") :]
    # The organisations are made up for the test.
    texts = [
        (notices["BSD-3-Clause"] + "\n" + rest).replace("the copyright holder nor", f"{name} nor").replace("\n", "\n * ")
        for name in ("Example Inc.", "the University of Nowhere, Dept. of\nTests,", "the copyright holder")
    ]
    assert _licences(spark, texts) == [["BSD-3-Clause"]] * 3


def test_licences_stated_in_ordinary_ways(spark):
    # The holders are made up for the test.
    notices = dict(licenses.NOTICES)
    cases = [
        ("Copyright (c) 2021 A. Person " + notices["MIT"], ["MIT"]),
        ("The code is licensed under the MIT License, see below.", ["MIT"]),
        ("/* " + notices["LGPL-2.1-or-later"].replace("\n", "\n * ") + " */", ["LGPL-2.1-or-later"]),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;", ["Apache-2.0", "MIT"]),
        ("# SPDX-License-Identifier: (GPL-2.0+ AND BSD-3-Clause)\n", ["BSD-3-Clause", "GPL-2.0-or-later"]),
        ("It is distributed under the terms of the GNU General Public License, version 2 or later, as is.", ["GPL-2.0-or-later"]),
        ("Copyright 2020 by nobody, who was licensed under age.", []),
    ]
    assert _licences(spark, [text for text, _ in cases]) == [want for _, want in cases]
