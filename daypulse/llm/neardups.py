"""Near-duplicate documents by SuperMinHash, banding, verification and grouping.

Documents are sets of word shingles. Documents with equal sets form a class, and
only one document of each class goes on. Its signature is cut into bands; classes
that share a band are candidates. With 40 bands of 6 values, a pair that overlaps by
0.8 misses every band with a chance of 5 in a million.

A band that thousands share would give millions of pairs, so links are found in
two passes. First each class meets only the most central class of each of its
bands. Linked classes then form components, and inside a component no further link
matters. The second pass takes the documents whose bands still hold several
components. Two linked sets share at least one of their rarest shingles, so those
from different components that do are compared. Every link is confirmed on the full sets.

Results: null and empty texts are linked with nothing; rows that share a
``doc_id`` are one document, with one of their texts compared; rows without a
``doc_id`` stand alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypulse.llm.hashing import mixed
from daypulse.llm.shingles import shingle_set, super_minhash
from daypulse.llm.staging import staged

BANDS, ROWS, SLOTS = 40, 6, 241
TEXTS_AT_ONCE = 256


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Per document: ``n_shingles``, a ``digest`` of the set and the hashes of its ``bands``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(1, ROWS + 1, dtype=np.uint64)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = [shingle_set((text or "").encode(), words) for text in part.column("text").to_pylist()]
                full = [s for s in sets if len(s)]
                bands = iter(())
                if full:
                    slots = super_minhash(full, SLOTS)[:, :BANDS * ROWS].reshape(len(full), BANDS, ROWS)
                    keys = mixed(mixed(slots + order).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                    bands = iter(keys.view(np.int64).tolist())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([next(bands) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and its ``shingles``."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = [shingle_set((text or "").encode(), words).view(np.int64) for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.mapInArrow(build, "doc_id bigint, shingles array<bigint>")


def overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with both set sizes and how many shingles they share."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    return (pairs.join(left, "a").join(right, "b")
                 .select("a", "b", F.size("of_a").alias("size_a"), F.size("of_b").alias("size_b"),
                         F.size(F.array_intersect("of_a", "of_b")).alias("shared")))


def rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``size``, ``shingle`` and how many shingles are ``left`` from it on, for the rarest of each set.

    A linked set holds at least ``percent`` of a document's shingles. So of one more
    than the others, taken in one order for all sets, two linked sets share at least one.
    """
    each = sets.select("doc_id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    met = each.groupBy("shingle").agg(F.count("*").alias("met"))
    ranked = each.join(met, "shingle").withColumn("rank", F.row_number().over(Window.partitionBy("doc_id").orderBy("met", "shingle")))
    return ranked.where((F.col("rank") <= F.col("size") - F.ceil(F.col("size") * percent / 100) + 1) & (F.col("met") > 1)) \
                 .select("doc_id", "size", "shingle", (F.col("size") - F.col("rank") + 1).alias("left"))


def pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of documents from different components that share a ``shingle``.

    The component that a shingle occurs in most never meets itself, however large it is. From the rarest
    shingle that two sets share, either has as many ``left`` as they share in all; pairs with too few are left out.
    """
    sizes = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"))
    main = (sizes.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"))
    mixed_rows = staged(rows.join(main, "shingle"), "mixed-shingles")
    a, b = (mixed_rows.select("shingle", "main", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "component", "size", "left")))
            for side in "ab")
    met = a.where("component_a != main").drop("main").join(b.drop("main"), "shingle").where(
        (F.col("component_a") != F.col("component_b"))
        & linked(F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b"), percent))
    return met.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def linked(shared: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * shared >= percent * (size_a + size_b - shared)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches over ``links`` (``a``, ``b``).

    Union-find by stars: every node hands its neighbours to the smallest one it knows,
    until each component is a star around its smallest node.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Larger neighbours move to the smallest node known here, then smaller ones do.
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(nearest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = staged(small.unionByName(nearest.select("a", F.col("least").alias("b"))).where("a > b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share ``percent`` of their union or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to; that document is kept.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = staged(signatures(rows, words), "signatures")
    comparable = signed.where("n_shingles > 0 and doc_id is not null")
    classes = staged(comparable.groupBy("digest").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last")), "copy-classes")
    copies = (comparable.join(classes.where("last > head"), "digest").where("doc_id > head")
                        .select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    heads = classes.groupBy(F.col("head").alias("doc_id")).agg(F.min("digest").alias("digest"))
    bands = (comparable.join(heads, ["doc_id", "digest"]).select("doc_id", F.explode("bands").alias("band")).distinct())
    bands = staged(bands, "bands")
    met = bands.groupBy("band").agg(F.count("*").alias("met")).where("met > 1")
    shared = staged(bands.join(met, "band"), "shared-bands")
    central = shared.groupBy("doc_id").agg(F.sum("met").alias("met_in_all"))
    hubs = (shared.join(central, "doc_id").groupBy("band")
                  .agg(F.min_by("doc_id", F.struct(-F.col("met_in_all"), "doc_id")).alias("hub")))
    members = staged(shared.drop("met").join(hubs, "band"), "band-members")

    needed = members.select("doc_id").distinct()
    sets = staged(shingle_sets(rows.join(needed, "doc_id"), words).dropDuplicates(["doc_id"]), "shingle-sets")
    spokes = members.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    measured = staged(overlap(spokes, sets), "hub-overlaps")
    enough = linked(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)
    first = measured.where(enough).select("a", "b")
    groups = components(first)

    placed = (members.select("band", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    unsettled = staged(placed.join(split.select("band"), "band").select("doc_id", "component").distinct(), "unsettled")
    rare = rarest_shingles(sets.join(unsettled.select("doc_id"), "doc_id"), percent)
    across = pairs_across(rare.join(unsettled, "doc_id"), percent)
    met_hub = measured.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    second = overlap(across.join(met_hub, ["a", "b"], "left_anti"), sets).where(enough).select("a", "b")
    found = components(copies.unionByName(first).unionByName(second))
    return (signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                  .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
