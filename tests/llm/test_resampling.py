"""Importance resampling against a plain version in Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa

from kestrel.llm import resampling
from kestrel.llm.resampling import radix_ranks, resample, text_features


def _buckets(text: str | None) -> list[int]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _texts() -> list[str | None]:
    rnd = random.Random(6)
    pool = ["".join(rnd.choice("abcXYZé0") for _ in range(rnd.randint(1, 9))) for _ in range(200)]
    texts = [rnd.choice([" ", ", ", "-"]).join(rnd.choices(pool, k=rnd.randint(0, 60))) for _ in range(150)]
    return [*texts, None, "", "...", "one", "TWO words", "x" * 3000 + " b " + "y" * 33, texts[3], texts[3], "ab " * 3000]


def test_features_have_the_checksums_of_the_written_out_runs(monkeypatch):
    texts = _texts()
    for size in (100, 1 << 20):
        monkeypatch.setattr(resampling, "_CHUNK_BYTES", size)
        found: list[Counter] = [Counter() for _ in texts]
        for at, _, owners, buckets in text_features(pa.array(texts)):
            for owner, bucket in zip(owners.tolist(), buckets.tolist(), strict=True):
                found[at + owner][bucket] += 1
        assert found == [Counter(_buckets(t)) for t in texts]


def test_draw_matches_plain_version(spark):
    rows = list(enumerate(_texts()))
    target = [(1, rows[2][1]), (2, rows[5][1]), (3, None), (4, "zz top")]
    have, want = (Counter(b for _, t in side for b in _buckets(t)) for side in (rows, target))
    all_have, all_want = sum(have.values()) + 10_000, sum(want.values()) + 10_000

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((want[b] + 1) * all_have / ((have[b] + 1) * all_want)))

    expected = []
    for doc, text in rows:
        h = int(hashlib.sha256(f"42:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) for b in _buckets(text))
        expected.append([doc, len(_buckets(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in expected if r[1] >= 57), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * 20 // 100], 1):
        row[4] = rank
    documents = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id int, text string, rank int, row string").repartition(4)
    got = resample(documents, spark.createDataFrame(target, "item_id int, text string"), percent=20).collect()
    assert sorted(map(list, got), key=lambda r: r[0]) == expected
    assert resample(documents.limit(0), documents.limit(0)).count() == 0


def test_radix_ranks_are_a_total_order_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK_ROWS", 50)
    rnd = random.Random(8)
    rows = [(rnd.choice([5, 5, 5, -(10**9), rnd.randint(-(10**6), 10**6)]), rnd.randint(0, 900)) for _ in range(1000)] + [(5, None), (5, 3), (5, 3)]
    frame = spark.createDataFrame(rows, "score bigint, id bigint").repartition(7)
    got = sorted(radix_ranks(frame, "score", "id").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in got] == list(range(1, len(rows) + 1))
    assert [(r["score"], r["id"]) for r in got] == sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
