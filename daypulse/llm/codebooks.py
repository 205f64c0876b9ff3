"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Vectors are turned into integers and cut into equal parts, and every part position
learns a codebook by k-means. All distances are exact integers, so a
result doesn't depend on how rows are spread over tasks.

Most distances needn't be worked out. The distances of every part to a few fixed
pivots are measured once and stored. Each round measures only pivots against
codebook entries; by the triangle inequality, the difference of the two is a lower bound of the
distance between part and entry. Entries are tried in the order of that bound, and
none is tried whose bound exceeds the best distance found.

Results: vectors that are null, hold a null or a component that isn't finite, or differ in
length from the vector with the least id are left out; so are those with a component of 32,768 or
more either way, whose squares exceed 64 bits. Rows without an id are coded, but never start a
codebook. Repeated rows count as often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.llm.staging import staged

SCALE = 4096
LIMIT = 1 << 15
PIVOTS = 4
ROWS = 4096  # vectors measured at once


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the vectors that can be coded."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < LIMIT, F.lit(False)))
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == (first[0] if first else 0))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return np.square(a - b).sum(-1)


def spread_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of ``entries``: the first one, then always the one furthest from all chosen in total."""
    chosen, total = [0], np.sqrt(squares(entries, entries[0]))
    while len(chosen) < min(PIVOTS, len(entries)):
        total[chosen[-1]] = -np.inf
        chosen.append(int(total.argmax()))
        total = total + np.sqrt(squares(entries, entries[chosen[-1]]))
    return entries[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``parts`` its nearest entry, the first one on ties, and the squared distance to it."""
    from_pivots = np.sqrt(squares(pivots[:, None], entries[None]))
    bound = np.zeros((len(parts), len(entries)))
    for near, far in zip(to_pivots.T, from_pivots):
        # The margin covers the rounding of both distances.
        np.maximum(bound, np.abs(near[:, None] - far) - 1e-6 * (near[:, None] + far), out=bound)
    order = bound.argsort(1, kind="stable")
    bound = np.square(np.take_along_axis(bound, order, 1))
    best, which = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), len(entries))
    rows = np.arange(len(parts))
    for rank in range(len(entries)):
        rows = rows[bound[rows, rank] <= best[rows]]
        if not len(rows):
            break
        entry = order[rows, rank]
        found = squares(parts[rows], entries[entry])
        better = (found < best[rows]) | ((found == best[rows]) & (entry < which[rows]))
        best[rows[better]], which[rows[better]] = found[better], entry[better]
    return which, best


def measured_parts(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` as integers in ``whole``, with the distances ``to_pivots`` of every part."""
    n_parts, _, width = pivots.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                piece = batch.slice(start, ROWS)
                whole = np.floor(SCALE * piece.column("embedding").flatten().to_numpy()).astype(np.int64)
                parts = whole.reshape(-1, n_parts, 1, width)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("vec_id"), piece.column("label"), lists(whole.astype(np.int32), piece.num_rows),
                     lists(np.sqrt(squares(parts, pivots)).astype(np.float32).ravel(), piece.num_rows)],
                    ["vec_id", "label", "whole", "to_pivots"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema.fields}
    return vectors.mapInArrow(measure, f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole array<int>, to_pivots array<float>")


def lists(values: np.ndarray, rows: int) -> pa.Array:
    """``values`` dealt out to ``rows`` lists of equal length."""
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * (len(values) // rows), pa.array(values))


def assigned(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, books: np.ndarray) -> Iterator[tuple]:
    """Pieces of the batches with their ``parts`` and, for each part, the nearest entry and its squared distance."""
    n_parts, n_pivots, width = pivots.shape
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            piece = batch.slice(start, ROWS)
            parts = piece.column("whole").flatten().to_numpy().astype(np.int64).reshape(-1, n_parts, width)
            near = piece.column("to_pivots").flatten().to_numpy().astype(np.float64).reshape(-1, n_parts, n_pivots)
            found = [nearest(parts[:, p], near[:, p], pivots[p], books[p]) for p in range(n_parts)]
            yield piece, parts, np.stack([w for w, _ in found], 1), np.stack([d for _, d in found], 1)


def improved(measured: DataFrame, pivots: np.ndarray, books: np.ndarray) -> np.ndarray:
    """``books`` after one round: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for _, parts, which, _ in assigned(batches, pivots, books):
            for p in range(len(books)):
                np.add.at(sums[p], which[:, p], parts[:, p])
                counts[p] += np.bincount(which[:, p], minlength=books.shape[1])
        used = np.argwhere(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used[:, 0]), pa.array(used[:, 1]), pa.array(counts[counts > 0]), pa.array(list(sums[counts > 0]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"])

    width = books.shape[2]
    totals = (measured.mapInArrow(add_up, "part bigint, entry bigint, n bigint, sums array<bigint>").groupBy("part", "entry")
                      .agg(F.sum("n"), F.array(*(F.sum(F.col("sums")[i].cast("decimal(19,0)")) for i in range(width)))))
    books = books.copy()
    for part, entry, n, sums in totals.collect():  # one row per codebook entry
        books[part, entry] = [int(total) // n for total in sums]
    return books


def encode_vectors(vectors: DataFrame, n_parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``) and the codebooks, by part, entry and place.

    A code row has ``vec_id``, ``label``, ``code`` (the entries' numbers in part order, two hexadecimal digits each) and
    ``error``, the squared distances of its parts to their entries. At most 256 ``entries`` fit into two digits.
    """
    rows = usable(vectors)
    seeds = rows.orderBy(F.asc_nulls_last("vec_id"), "embedding").where("vec_id is not null").limit(entries).select("embedding").collect()
    if not seeds:
        return rows.where("false").select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros((n_parts, 0, 0), np.int64)
    first = np.floor(SCALE * np.array([s[0] for s in seeds])).astype(np.int64)
    if first.shape[1] % n_parts:
        raise ValueError(f"{first.shape[1]} components can't be cut into {n_parts} equal parts")
    books = first.reshape(len(seeds), n_parts, -1).transpose(1, 0, 2)
    pivots = np.stack([spread_pivots(book) for book in books])
    measured = staged(measured_parts(rows, pivots), "vector-parts")
    for _ in range(rounds):
        books = improved(measured, pivots, books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, which, errors in assigned(batches, pivots, books):
            codes = [row.tobytes().hex() for row in which.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([piece.column("vec_id"), piece.column("label"), pa.array(codes), pa.array(errors.sum(1))],
                                             ["vec_id", "label", "code", "error"])

    kinds = {f.name: f.dataType.simpleString() for f in measured.schema.fields}
    return measured.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error bigint"), books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the errors of all rows with the same label added up; null is a label too."""
    codes = staged(codes, "vector-codes")
    # Written first, the short list of labels is small enough to be sent to every executor as it is.
    totals = staged(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of_label")
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label")


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
