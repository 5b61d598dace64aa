"""Removal of long repeated byte strings, found by difference-cover sampling of suffixes.

A string of ``length`` bytes that starts in two places is found without sorting all suffixes. Positions are
sampled by a difference cover: for any two places there is a shift of less than ``PERIOD`` bytes that takes
both to sampled positions. So wherever such a string repeats, two sampled suffixes begin with the same
``length - PERIOD + 1`` bytes. Sampled suffixes are named by that beginning, and equal names are brought together;
suffixes whose name is unique are done with. The rest are named again by a longer range, which settles the
inside of long repeats. Near the ends of repeats, what two halves of the range have in common with others
narrows down which places are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import RangeHashes, scramble, utf8
from kestrel.sources.tables import read_table

# A perfect difference cover: every difference modulo PERIOD occurs between two of its residues.
PERIOD = 133
COVER = (0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109)
_SAMPLED = np.isin(np.arange(PERIOD), COVER)
_SLICE = 1 << 20
# The bits of a name that are sent beside its part.
_SENT = np.uint64((1 << 56) - 1)
# Places that are gathered before they are sent to be compared.
_GATHER = 1 << 20


def _pack(values: np.ndarray) -> bytes:
    """Integers with their bytes regrouped by significance, so that small ones compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


class _Places(NamedTuple):
    """Places in documents, packed: each document in a row, how many of its places follow, and their gaps."""

    docs: bytes
    counts: bytes
    gaps: bytes

    @classmethod
    def of(cls, docs: np.ndarray, places: np.ndarray) -> _Places:
        heads = np.flatnonzero(np.r_[True, docs[1:] != docs[:-1]])
        gaps = np.diff(places, prepend=places[:1])
        gaps[heads] = places[heads]
        return cls(_pack(docs[heads]), _pack(np.diff(np.r_[heads, len(docs)]).astype(np.uint32)), _pack(gaps))


def _read_places(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of everything that the rows hold in packed form."""
    docs = np.concatenate([_unpack(x, np.int64) for x in rows["docs"]])
    counts = np.concatenate([_unpack(x, np.uint32) for x in rows["counts"]]).astype(np.int64)
    gaps = np.concatenate([_unpack(x, np.uint32) for x in rows["gaps"]])
    heads = np.cumsum(counts) - counts
    summed = np.cumsum(gaps, dtype=np.uint32)
    return np.repeat(docs, counts), summed - np.repeat(summed[heads] - gaps[heads], counts)


def _names(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit name for the bytes between ascending, short ranges' ends; the length counts, too."""
    names = np.empty(len(starts), np.uint64)
    for at in range(0, len(data), _SLICE):
        first, last = np.searchsorted(starts, [at, at + _SLICE])
        if last > first:
            own = slice(first, last)
            names[own] = RangeHashes(data[at : at + _SLICE + 1024]).of(starts[own] - at, stops[own] - at)
    return scramble(names + (stops - starts).astype(np.uint64))


class _Sender:
    """Gathers named places and hands them out by name.

    Of the places that share a name in one batch, only the first is sent to be compared with other
    batches, marked as repeated; the others go to a part of their own. A string that is in very many
    texts so puts no more than one place of each batch into one task.
    """

    def __init__(self, parts: int):
        self.parts, self.held, self.bytes = parts, [], 0

    def add(self, doc: int, places: np.ndarray, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((names, np.full(len(places), doc, np.int64), places.astype(np.uint32)))
        self.bytes += len(places)
        if self.bytes >= _GATHER:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if self.bytes:
            names, docs, places = (np.concatenate(x) for x in zip(*self.held, strict=True))
            names &= ~np.uint64(1)
            order = np.argsort(names, kind="stable")
            same = names[order[1:]] == names[order[:-1]]
            alone = -1 - int(names[0] >> np.uint64(2))
            # The part stands for some bits of the name; seven bytes hold the others and the mark.
            names, part = np.divmod(names >> np.uint64(1), np.uint64(self.parts))
            names, part = (names << np.uint64(1)) & _SENT, part.astype(np.int64)
            names[order[:-1][same]] |= np.uint64(1)
            part[order[1:][same]] = alone
            order = np.argsort(part, kind="stable")
            rows = []
            for group in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
                own = int(part[group[0]])
                rows.append((own, _pack(names[group]) if own >= 0 else b"", *_Places.of(docs[group], places[group])))
            columns = [pa.array([r[i] for r in rows], pa.binary() if i else pa.int64()) for i in range(5)]
            yield pa.RecordBatch.from_arrays(columns, names=["part", "names", "docs", "counts", "gaps"])
        self.held, self.bytes = [], 0


def _compare(group: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """The places of one part whose name is repeated, for each bucket of documents; a bit for each place
    tells whether it stands first under its name."""
    docs, places = _read_places(group)
    first = np.zeros(len(docs), bool)
    if group["part"].iloc[0] >= 0:
        names = np.concatenate([_unpack(x, np.uint64) for x in group["names"]])
        repeated = (names & np.uint64(1)).astype(bool)
        names >>= np.uint64(1)
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        first[order[np.r_[True, ~same]]] = True
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        docs, places, first = docs[repeated], places[repeated], first[repeated]
    bucket = (docs.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((docs, bucket))
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    rows = [
        (bucket[own[0]], *_Places.of(docs[own], places[own]), np.packbits(first[own]).tobytes()) for own in np.split(order, cuts) if len(own)
    ]
    return pd.DataFrame(rows, columns=["bucket", "docs", "counts", "gaps", "firsts"])


def _by_document(group: pd.DataFrame) -> pd.DataFrame:
    """The places of each document of a bucket, and those among them that stand first under their name."""
    docs, places = _read_places(group)
    sizes = [int(_unpack(x, np.uint32).sum()) for x in group["counts"]]
    first = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(group["firsts"], sizes, strict=True)]).astype(bool)
    order = np.argsort(docs, kind="stable")
    docs, places, first = docs[order], places[order], first[order]
    cuts = np.flatnonzero(docs[1:] != docs[:-1]) + 1
    pieces = zip(np.split(places, cuts), np.split(first, cuts), strict=True)
    packed = [(_pack(own), _pack(own[lead])) for own, lead in pieces]
    return pd.DataFrame({"doc": docs[np.r_[0, cuts]], "places": [x for x, _ in packed], "firsts": [x for _, x in packed]})


def _repeated(sent: DataFrame, buckets: int, places: str, firsts: str = "firsts") -> DataFrame:
    """``(doc, places, firsts)``: packed places whose name occurs more than once, for each document.

    They leave the parts in buckets of documents, since most parts hold only a few places of a document.
    """
    found = sent.groupBy("part").applyInPandas(lambda group: _compare(group, buckets), "bucket bigint, docs binary, counts binary, gaps binary, firsts binary")
    split = found.groupBy("bucket").applyInPandas(_by_document, "doc bigint, places binary, firsts binary")
    return split.select("doc", F.col("places").alias(places), F.col("firsts").alias(firsts))


def _texts(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Number and bytes of each text, then its places from each of ``columns``."""
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        numbers, marks = batch.column("doc").to_pylist(), [batch.column(c).to_pylist() for c in columns]
        for i, doc in enumerate(numbers):
            found = [_unpack(m[i] or b"", np.uint32) for m in marks]
            yield doc, data[bounds[i] : bounds[i + 1]], *(x.astype(np.int64) for x in found)


def _cover(places: np.ndarray, before: int, after: int, size: int) -> np.ndarray:
    """Whether each of ``size`` positions is at most ``before`` ahead of a place or ``after`` behind it."""
    edges = np.bincount(np.clip(places - before, 0, size), minlength=size + 1)
    edges -= np.bincount(np.clip(places + after + 1, 0, size), minlength=size + 1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(documents: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, spans, kept)`` for every row of ``documents`` (doc_id, text).

    Removes each byte that is covered by a string of ``length`` bytes which also starts elsewhere, in the
    same or another text; strings are judged on the input and never run across texts. ``spans`` are the
    removed runs (start from 0, bytes), ``kept`` is what is left of the UTF-8 bytes. A null text is empty.
    Of a passage that repeats, every copy is removed. Strings are compared by hashes of 55 bits and more, up to 63 as the
    input grows.
    """
    if length < PERIOD + 32:
        raise ValueError(f"length must be at least {PERIOD + 32}")
    texts = documents.select(F.xxhash64("doc_id", "text").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, buckets = 1 + total // (24 << 20), 1 + total // (4 << 20)
    short, reach, half = length - PERIOD + 1, PERIOD - 1, PERIOD // 2
    # Names that only choose what is looked at more closely need no more bits than keep most apart;
    # less those that the part stands for, they fit in four bytes at every size.
    spare = np.uint64(max(0, 58 - total.bit_length()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(parts)
        for doc, data in _texts(batches):
            if len(data) >= length:
                places = np.flatnonzero(np.resize(_SAMPLED, len(data) - short + 1))
                yield from sender.add(doc, places, _names(data, places, places + short) >> spare)
        yield from sender.send()

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name repeated samples by all bytes that a string can cover which is compared there."""
        sender = _Sender(parts)
        for doc, data, near in _texts(batches, "near"):
            near.sort()
            starts, stops = np.maximum(near - reach, 0), np.minimum(near + length, len(data))
            # Where a text begins or ends close by, the sample's own place in the range counts, too.
            names = _names(data, starts, stops) + scramble((near - starts).astype(np.uint64))
            yield from sender.add(doc, near, scramble(names))
        yield from sender.send()

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name two parts of the range around samples that are not known to repeat in full: what all
        strings share that start up to ``half`` bytes ahead of the sample, and what those further ahead
        share. One sample of each repeated range takes part, too, so that it can be found from elsewhere."""
        sender = _Sender(parts)
        for doc, data, near, inside, firsts in _texts(batches, "near", "inside", "firsts"):
            asked = np.union1d(np.setdiff1d(near, inside), firsts)
            for late, start, stop in ((0, 0, length - half), (1, -half - 1, length - reach)):
                fits = asked[(asked + start >= 0) & (asked + stop <= len(data))]
                yield from sender.add(doc, 2 * fits + late, scramble(_names(data, fits + start, fits + stop) + np.uint64(late)) >> spare)
        yield from sender.send()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Name every string that shares such a part with another place."""
        sender = _Sender(parts)
        for doc, data, asked in _texts(batches, "asked"):
            late, size = asked % 2 == 1, max(0, len(data) - length + 1)
            close, far = asked[~late] // 2, asked[late] // 2 - half - 1
            places = np.flatnonzero(_cover(close, half, 0, size) | _cover(far, reach - half - 1, 0, size))
            yield from sender.add(doc, places, _names(data, places, places + length))
        yield from sender.send()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for _, data, inside, ends in _texts([batch], "inside", "ends"):
                starts = _cover(inside, reach, 0, max(0, len(data) - length + 1))
                starts[ends] = True
                removed = _cover(np.flatnonzero(starts), 0, length - 1, len(data))
                edges = np.flatnonzero(np.diff(np.r_[False, removed, False])).reshape(-1, 2)
                spans.append([{"start": int(a), "bytes": int(b - a)} for a, b in edges])
                kept.append(data[~removed].tobytes())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("bytes", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "spans", "kept"])

    named = "part bigint, names binary, docs binary, counts binary, gaps binary"
    near = _repeated(texts.select("doc", "text").mapInArrow(sample, named), buckets, "near").select("doc", "near")
    # All later steps read the same columns, so that the texts are shuffled by document only once.
    first = texts.join(near, "doc", "left")
    inside = _repeated(first.mapInArrow(extend, named), buckets, "inside")
    second = first.join(inside, "doc", "left")
    asked = _repeated(second.mapInArrow(narrow, named), buckets, "asked").select("doc", "asked")
    ends = _repeated(texts.join(asked, "doc", "left").mapInArrow(settle, named), buckets, "ends").select("doc", "ends")
    marked = second.join(ends, "doc", "left")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(cut, f"doc_id {kind}, spans array<struct<start: bigint, bytes: bigint>>, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 200 bytes takes from each document, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["bytes"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
