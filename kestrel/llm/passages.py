"""Removal of long word passages that an earlier document holds too, found by recompression.

A text is a sequence of symbols, at first its words. A round of recompression gives each run of one symbol
a new name, and then each pair whose first symbol falls into one half of all names and whose second falls
into the other. A name is a hash of what it stands for, so all tasks give the same names without exchanging
them. Equal passages get equal symbols, but for a few at each end, where neighbours outside may join in.

``_Parse`` follows for every window of words which symbols are sure in this sense. One group of
neighbouring high-level symbols among them stands for the window. Spark brings equal ones together, which
reveals where texts may share a window; only there windows are named in full and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text_bytes import RangeHashes, scramble, utf8
from kestrel.sources.tables import read_table

ROUNDS = 4
# Neighbouring symbols that stand for a window together.
GROUP = 3
_CHUNK_BYTES = 1 << 20
# Names that are gathered before they are sent to be compared.
_GATHER = 1 << 20
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.iinfo(np.int64).max


class _Words(NamedTuple):
    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray  # the text of the chunk that each word belongs to


def _split(data: np.ndarray, bounds: np.ndarray) -> _Words:
    """The words of texts that lie end to end; no word runs across two texts."""
    inside = ~_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    breaks = bounds[(bounds > 0) & (bounds < len(data))]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    starts = np.flatnonzero(first)
    return _Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(bounds, starts, "right") - 1)


def _joined(values: np.ndarray, count: int) -> np.ndarray:
    """A name for each ``count`` neighbouring values."""
    size = len(values) - count + 1
    names = np.zeros(max(size, 0), np.uint64)
    for i in range(count if size > 0 else 0):
        names = scramble(names * _MIX + values[i : i + size])
    return names


class _Parse:
    """The symbols of each round, and for every word the range of symbols that a window is sure of.

    ``first[i]`` is the first sure symbol of a window that starts at word i, ``past[i]`` the one behind
    the last sure symbol of a window that ends with word i. Both depend on words of the window alone.
    """

    def __init__(self, names: np.ndarray, owners: np.ndarray):
        self.symbols, self.owners = names, owners
        self.first, self.past = np.arange(len(names)), np.arange(1, len(names) + 1)

    def _replace(self, joins: np.ndarray, names: np.ndarray, left_sure: np.ndarray, right_sure: np.ndarray) -> None:
        """Put symbols that join the one before them into its new symbol, and move the sure ranges."""
        heads = ~np.r_[False, joins]
        into = np.r_[np.cumsum(heads) - 1, heads.sum()]
        self.first = into[self.first] + ~np.r_[left_sure, True][self.first]
        self.past = np.r_[0, into[:-1] + right_sure][self.past]
        self.symbols, self.owners = names[heads], self.owners[heads]

    def compress(self, turn: int) -> None:
        if len(self.symbols) < 2:
            return
        unsure = np.zeros(len(self.symbols), bool)
        same = (self.symbols[1:] == self.symbols[:-1]) & (self.owners[1:] == self.owners[:-1])
        heads = np.flatnonzero(~np.r_[False, same])
        lengths = np.diff(np.r_[heads, len(self.symbols)]).astype(np.uint64)
        names = self.symbols.copy()
        runs = lengths > 1
        names[heads[runs]] = scramble(names[heads[runs]] + lengths[runs] * _MIX)
        self._replace(same, names, unsure, unsure)

        opens = (self.symbols >> np.uint64(turn)) & np.uint64(1) == 1
        joins = opens[:-1] & ~opens[1:] & (self.owners[1:] == self.owners[:-1])
        names = self.symbols.copy()
        names[:-1][joins] = _joined(self.symbols, 2)[joins]
        self._replace(joins, names, opens, ~opens)


def window_marks(names: np.ndarray, owners: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``window`` words start, and a mark for each that equal windows share.

    The mark is the smallest name of ``GROUP`` neighbouring sure symbols, of the last round that leaves so many.
    """
    places = np.flatnonzero(owners[: max(len(owners) - window + 1, 0)] == owners[window - 1 :])
    marks = np.zeros(len(places), np.uint64)
    parse = _Parse(names, owners)
    for turn in range(ROUNDS + 1):
        if turn:
            parse.compress(turn)
        first, past = parse.first[places], parse.past[places + window - 1] - GROUP + 1
        sure = np.flatnonzero(past > first)
        widths = (past - first)[sure]
        # The least of a range is the lesser of two overlapping ranges whose size is a power of two.
        least, size = _joined(parse.symbols, GROUP), 1
        while len(widths) and size <= widths.max():
            fits = (widths >= size) & (widths < 2 * size)
            own = sure[fits]
            marks[own] = np.minimum(least[first[own]], least[past[own] - size])
            least, size = np.minimum(least[:-size], least[size:]) if len(least) > size else least[:0], 2 * size
    return places, marks


class _Sender:
    """Gathers named places and hands them out by name, at most once a name and text.

    A place is ``settled`` here if a text with a smaller id in the same batch has its name, too; then it need
    not be compared. With ``mutual``, so is the place of that other text, which is still sent for others to
    find. A passage that is in very many texts so sends one row of each batch to one task.
    """

    def __init__(self, mutual: bool):
        self.mutual, self.held, self.size = mutual, [], 0

    def add(self, rows: np.ndarray, ids: np.ndarray, places: np.ndarray, names: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((rows, ids, places, names))
        self.size += len(rows)
        if self.size >= _GATHER:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            rows, ids, places, names = (np.concatenate(x) for x in zip(*self.held, strict=True))
            order = np.lexsort((places, rows, ids, names))
            rows, ids, places, names = rows[order], ids[order], places[order], names[order]
            opens = np.r_[True, names[1:] != names[:-1]]
            of_name = np.cumsum(opens) - 1
            settled = ids > ids[opens][of_name]
            found = settled.copy()
            if self.mutual:
                found |= (np.bincount(of_name, settled) > 0)[of_name]
            # Settled places of one text travel together, under a name of their own.
            names[settled] = scramble(rows[settled].view(np.uint64))
            order = np.lexsort((rows, names, settled))
            rows, ids, places, names, found = rows[order], ids[order], places[order], names[order], found[order]
            heads = np.flatnonzero(np.r_[True, (names[1:] != names[:-1]) | (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])])
            lists = pa.ListArray.from_arrays(pa.array(np.r_[heads, len(rows)], pa.int32()), pa.array(places, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[heads].view(np.int64)), pa.array(rows[heads]), pa.array(ids[heads]), pa.array(found[heads]), lists],
                names=["name", "row", "id", "found", "places"],
            )
        self.held, self.size = [], 0


_SENT = "name bigint, row bigint, id bigint, found boolean, places array<int>"


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, _Words]]:
    """Texts in groups of about ``_CHUNK_BYTES``, with their words; a longer text is a group of its own."""
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _CHUNK_BYTES, "right")) - 1)
            own = bounds[at : end + 1]
            yield batch.slice(at, end - at), _split(data[own[0] : own[-1]], own - own[0])
            at = end


def _numbers(chunk: pa.RecordBatch, column: str) -> np.ndarray:
    return chunk.column(column).to_numpy(zero_copy_only=False)


def _listed(chunk: pa.RecordBatch, words: _Words, column: str) -> np.ndarray:
    """Which words of a chunk are among the listed places of their text."""
    found = np.zeros(len(words.starts) + 1, bool)
    first = np.searchsorted(words.owners, np.arange(len(chunk)))
    for i, places in enumerate(chunk.column(column).to_pylist()):
        found[first[i] + np.array(places or [], np.int64)] = True
    return found[:-1]


def _in_text(words: _Words, places: np.ndarray) -> np.ndarray:
    """Places in a chunk as places in their texts."""
    return places - np.searchsorted(words.owners, words.owners[places])


def remove_known_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every row of ``documents`` (doc_id, text).

    Removes each word that is covered by ``window`` consecutive words which also start in a document with a
    smaller ``doc_id``, a whole number. Words are runs of anything but ASCII white space; passages are judged on
    the input. So of a passage that repeats, the first document keeps its copy. ``kept`` is what is left, joined by
    single spaces. A null text has no words; a null id counts as larger than all others, and of documents
    with equal ids neither is smaller. Windows are compared by 64-bit hashes among those that share a mark.
    """
    if window < GROUP:
        raise ValueError(f"window must be at least {GROUP}")
    texts = documents.select(
        F.xxhash64("doc_id", "text").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"), "doc_id", "text"
    )

    def marked(words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Names of all words; window places, their marks, and which of them open a row of equal marks."""
        names = RangeHashes(words.data).of(words.starts, words.stops)
        places, marks = window_marks(names, words.owners, window)
        follows = (marks[1:] == marks[:-1]) & (places[1:] == places[:-1] + 1)
        return names, places, marks, ~np.r_[np.zeros(min(len(places), 1), bool), follows]

    def reveal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(mutual=True)
        for chunk, words in _chunks(batches):
            _, places, marks, opens = marked(words)
            owner = words.owners[places[opens]]
            yield from sender.add(_numbers(chunk, "row")[owner], _numbers(chunk, "id")[owner], _in_text(words, places[opens]), marks[opens])
        yield from sender.send()

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = _Sender(mutual=False)
        for chunk, words in _chunks(batches):
            names, places, marks, opens = marked(words)
            if len(places):
                near = _listed(chunk, words, "near")[places[opens]][np.cumsum(opens) - 1]
                places, marks = places[near], marks[near]
                full = scramble(RangeHashes(names).of(places, places + window) + marks)
                owner = words.owners[places]
                yield from sender.add(_numbers(chunk, "row")[owner], _numbers(chunk, "id")[owner], _in_text(words, places), full)
        yield from sender.send()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words in _chunks(batches):
            known = np.flatnonzero(_listed(chunk, words, "known"))
            edges = np.bincount(known, minlength=len(words.starts) + 1) - np.bincount(known + window, minlength=len(words.starts) + 1)
            removed = np.cumsum(edges)[:-1] > 0
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id"),
                    pa.array(np.bincount(words.owners, minlength=len(chunk))),
                    pa.array(np.bincount(words.owners[removed], minlength=len(chunk))),
                    _spaced(words, ~removed, len(chunk)),
                ],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    by_name = Window.partitionBy("name")
    shared = texts.mapInArrow(reveal, _SENT).withColumn("found", F.col("found") | (F.min("id").over(by_name) < F.max("id").over(by_name)))
    near = shared.where("found").groupBy("row").agg(F.flatten(F.collect_list("places")).alias("near"))
    named = texts.join(near, "row").mapInArrow(verify, _SENT)
    earlier = named.withColumn("found", F.col("found") | (F.min("id").over(by_name) < F.col("id")))
    known = earlier.where("found").groupBy("row").agg(F.flatten(F.collect_list("places")).alias("known"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return texts.join(known, "row", "left").mapInArrow(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def _spaced(words: _Words, kept: np.ndarray, texts: int) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    starts, stops, owners = words.starts[kept], words.stops[kept], words.owners[kept]
    # A word that another one follows takes the byte behind it along, as the space between them.
    more = np.r_[owners[1:] == owners[:-1], np.zeros(min(len(owners), 1), bool)]
    data = words.data.copy()
    data[stops[more]] = 32
    edges = np.bincount(starts, minlength=len(data) + 2) - np.bincount(stops + more, minlength=len(data) + 2)
    taken = np.cumsum(edges)[: len(data)] > 0
    lengths = np.bincount(owners, stops - starts + more, texts).astype(np.int64)
    offsets = np.r_[0, np.cumsum(lengths)]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(data[taken])).cast(pa.string())


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing passages of 50 words that an earlier document holds takes from each document, and a
    digest of the rest."""
    kept = remove_known_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
