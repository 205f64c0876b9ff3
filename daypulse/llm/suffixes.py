"""Exact removal of long byte strings that occur more than once.

Every window of ``length`` bytes that also starts somewhere else is removed.
Sorting every suffix of a corpus isn't affordable, and most of it isn't needed:

1. Each window picks an anchor, the smallest hashed gram in it, so equal windows pick
   the same anchor at the same offset. Windows with one anchor and nearby offsets
   form a cell. They share a core of text; together they span the cell's whole.
2. A core that occurs once means that no window of its cell repeats. A whole that
   occurs again means that all of them do.
3. What is left are the edges of repeated passages: equal cores in different
   wholes. There the suffixes are sorted, deep and shallow: multikey quicksort
   over eight-byte characters to a shallow depth, then a blind trie for each group
   that still agrees. A trie compares only the bytes at its branches, plus one
   full comparison for each suffix.

All grouping is by hashes of text, so a passage that a third of all documents
share is counted before it is shuffled. Results: null and empty texts and texts
shorter than ``length`` lose nothing; repeated rows are copies of each other and
lose what they share; offsets are bytes of the UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.llm.hashing import RollingHash, window_minima
from daypulse.llm.staging import staged

GRAM = 32
CELL = 93  # window offsets in a cell: four cells cover the offsets of a 400-byte window
PIECE = 1 << 20  # bytes of a long text handled at once
SHALLOW = 32
CELLS_SCHEMA = "row_id bigint, start int, length int, core bigint, whole bigint"
SPANS_SCHEMA = "row_id bigint, start int, end int"


def cells(data: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start and length of each cell's whole in ``data``, and the hashes of its core and whole."""
    last = (-1, -1)
    for begin in range(0, max(0, len(data) - length + 1), PIECE):
        left = max(0, begin - CELL)
        piece = data[left:begin + PIECE + 2 * length + CELL]
        hashed = RollingHash(piece)
        at = np.arange(len(piece) - GRAM + 1)
        # The place fills the low bits, so that the rightmost of equal grams is smallest.
        keys = hashed.spans(at, at + GRAM) & np.uint64(~0xFFFFFF & (1 << 64) - 1) | np.uint64(0xFFFFFF) - at.astype(np.uint64)
        anchors = 0xFFFFFF - (window_minima(keys, length - GRAM + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.arange(begin - left, min(len(anchors), begin - left + PIECE))
        anchors = anchors[starts]
        offsets = (anchors - starts) // CELL
        new = np.flatnonzero(np.diff(anchors, prepend=-1).astype(bool) | np.diff(offsets, prepend=-1).astype(bool))
        if (anchors[0] + left, offsets[0]) == last:
            new = new[1:]
        last = (anchors[-1] + left, offsets[-1])
        anchors, offsets = anchors[new], offsets[new]
        core = hashed.spans(anchors - offsets * CELL, anchors - (offsets + 1) * CELL + 1 + length, offsets)
        start = np.maximum(anchors - (offsets + 1) * CELL + 1, 0)
        end = np.minimum(anchors - offsets * CELL + length, len(piece))
        yield start + left, end - start, core.view(np.int64), hashed.spans(start, end, offsets).view(np.int64)


def equal_windows(data: bytes, starts: np.ndarray, length: int) -> Iterator[list[int]]:
    """Groups of two or more ``starts`` whose next ``length`` bytes agree."""
    padded = np.frombuffer(data + bytes(8), np.uint8)
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, min(SHALLOW, length - 7), 8):
        character = eights[starts + depth].view(">u8").ravel().astype(np.uint64)
        order = np.lexsort((character, group))
        starts, group, character = starts[order], group[order], character[order]
        group = np.cumsum(np.diff(group, prepend=-1).astype(bool) | (np.diff(character, prepend=character[:1]) != 0)) - 1
        kept = np.bincount(group)[group] > 1 if len(group) else slice(0)
        starts, group = starts[kept], group[kept]
    cuts = np.flatnonzero(np.diff(group)) + 1
    for members in np.split(starts, cuts):
        if len(members):
            yield from (leaf for leaf in blind_trie(data, members.tolist(), length) if len(leaf) > 1)


def blind_trie(data: bytes, starts: list[int], length: int) -> Iterator[list[int]]:
    """Leaves of a trie over suffixes, each the starts with equal first ``length`` bytes.

    An inner node is the depth at which its suffixes part and its children by their byte there.
    """
    root: list | tuple = [starts[0]]
    for start in starts[1:]:
        text = data[start:start + length]
        node = root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        other = data[node[0]:node[0] + length]
        if text == other:
            node.append(start)
            continue
        apart = int.from_bytes(text) ^ int.from_bytes(other)
        depth = length - (apart.bit_length() + 7) // 8
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth]] = [start]
            continue
        branch = (depth, {other[depth]: node, text[depth]: [start]})
        if above is None:
            root = branch
        else:
            above[1][text[above[0]]] = branch
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
        else:
            yield node


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs that the spans cover, in order."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.concatenate([[True], starts[1:] > ends[:-1]]) if len(starts) else np.zeros(0, bool)
    return starts[new], ends[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(ends) - 1]])] if len(starts) else ends


def edge_spans(slices: DataFrame, length: int) -> DataFrame:
    """Spans of repeated windows in ``slices`` that occur once as a whole.

    ``slices`` has ``core``, ``n`` (occurrences of the whole), ``row_id``, ``start`` and the bytes ``part``.
    """
    def spans(rows: list[dict]) -> pa.RecordBatch:
        data = b"".join(r["part"] for r in rows)
        sizes = np.array([len(r["part"]) for r in rows])
        ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(len(rows)), sizes - length + 1)
        starts = np.concatenate([np.arange(e - s, e - length + 1) for s, e in zip(sizes, ends)])
        origin = ends - sizes
        owner_of = np.zeros(len(data), np.int32)
        owner_of[starts] = owner
        found = []
        for same in equal_windows(data, starts, length):
            own = [(rows[k := owner_of[s]], s - int(origin[k])) for s in same]
            places = {(r["row_id"], r["start"] + s) for r, s in own}
            # Slices of one text can overlap, so a window may have met itself.
            if len(places) > 1 or any(r["n"] > 1 for r, _ in own):
                found += [(r["row_id"], r["start"] + s, r["start"] + s + length) for r, s in own if r["n"] == 1]
        columns = zip(*found) if found else [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))],
                                          ["row_id", "start", "end"])

    def sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > PIECE and row["core"] != rows[-1]["core"]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["part"])
        if rows:
            yield spans(rows)

    return slices.repartition("core").sortWithinPartitions("core").mapInArrow(sort_groups, SPANS_SCHEMA)


def repeated_spans(texts: DataFrame, length: int = 400) -> DataFrame:
    """Spans (``row_id``, ``start``, ``end``) that cover every repeated window of ``texts``.

    ``texts`` has the UTF-8 bytes ``data`` and a ``row_id`` that differs where they do. Spans can overlap.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, data in zip(batch.column("row_id").to_pylist(), batch.column("data")):
                for start, size, core, whole in cells(np.frombuffer(data.as_buffer(), np.uint8), length):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(start), row_id)), pa.array(start.astype(np.int32)),
                         pa.array(size.astype(np.int32)), pa.array(core), pa.array(whole)],
                        ["row_id", "start", "length", "core", "whole"])

    long_enough = texts.where(F.octet_length("data") >= length)
    found = staged(long_enough.mapInArrow(scan, CELLS_SCHEMA), "text-cells")
    again = found.groupBy("core").agg(F.count("*").alias("met")).where("met > 1").select("core")
    shared = staged(found.join(again, "core"), "shared-cells")
    wholes = (shared.groupBy("core", "whole")
                    .agg(F.count("*").alias("n"), F.min(F.struct("row_id", "start", "length")).alias("place")))
    kinds = wholes.groupBy("core").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    edges = (wholes.join(kinds, "core").select("core", "n", "place.*").groupBy("row_id")
                   .agg(F.collect_list(F.struct("core", "n", "start", "length")).alias("edge")))
    slices = (texts.join(edges, "row_id").select("row_id", "data", F.explode("edge").alias("edge"))
                   .select("row_id", "edge.core", "edge.n", "edge.start",
                           F.expr("substring(data, edge.start + 1, edge.length)").alias("part")))
    full = shared.join(wholes.where("n > 1").select("core", "whole"), ["core", "whole"])
    return full.select("row_id", "start", (F.col("start") + F.col("length")).alias("end")).unionByName(edge_spans(slices, length))


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the bytes ``kept``, ``n_bytes`` and the maximal ``removed`` runs (start, end)."""
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("data"))
    # Rows that agree in both share a number: their text then counts as often as it occurs.
    texts = texts.withColumn("row_id", F.xxhash64("doc_id", "data"))
    spans = repeated_spans(texts, length).groupBy("row_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for data, found in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
                starts, ends = merged(*(np.array([s[k] for s in found or ()], np.int64) for k in ("start", "end")))
                bounds = [0, *np.column_stack([starts, ends]).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2])))
                removed.append([{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())])
            sizes = pa.array([len(d) for d in batch.column("data").to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), sizes, pa.array(removed, RUNS)],
                                             ["doc_id", "kept", "n_bytes", "removed"])

    return (texts.join(spans, "row_id", "left").select("doc_id", "data", "spans")
                 .mapInArrow(cut, "doc_id bigint, kept binary, n_bytes bigint, removed array<struct<start: int, end: int>>"))


RUNS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
