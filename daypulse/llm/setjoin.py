"""Similarity join of documents as sets of word shingles, exact at any threshold, for small and large sets apart.

Documents with equal sets form a class, and only one document of each goes on.

Small sets are joined by subsets. Sets of sizes ``a`` and ``b`` are linked if they share a certain number of
shingles, so each writes down a key for every subset of that size, and a link is an equal key.
All sets with a key are linked to one of them: a group of any size gives one link per set.

The number of subsets explodes with the size, so large sets scan inverted lists instead. A list
names the sets that hold a shingle, and counting along a set's lists tells how much it shares with
others. Most lists can be left out: with all shingles in one order, linked
sets already share several of their first ones. Sets that share too few of these are done. The others meet
the most central sets of each of their lists; the links found form components, and
only sets of different components are compared further, by the lists of their rarest shingles:
first with the most central sets there, then all that are still apart.

The boundary between small and large is the size at which the rows of both ways add up to the least.

Results: null, empty and blank texts have no shingles and are linked with nothing; rows that share a ``doc_id``
are one document, with one of their texts compared; rows without a ``doc_id`` stand alone; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.llm.hashing import mixed
from daypulse.llm.neardups import components, linked, overlap, pairs_across, rarest_shingles, shingle_sets
from daypulse.llm.shingles import shingle_set
from daypulse.llm.staging import staged

# Sets of more shingles are never joined by subsets; their number is out of reach.
MOST_FOR_SUBSETS = 32
TEXTS_AT_ONCE = 256
# Central sets that every set of a list meets. More of them settle more of a large group at once.
HUBS = 8


def spare(size, percent: int):
    """How many shingles of a set of ``size`` a linked set can lack."""
    return (100 - percent) * size // 100


def votes(size, percent: int):
    """How many of their first shingles two linked sets share at least, when the smaller one has ``size``."""
    return max(1, spare(size, percent))


def first_shingles(size: int, percent: int) -> int:
    """How many shingles of a set of ``size`` are listed."""
    return spare(size, percent) + votes(size, percent)


def fewest_votes(size: Column, percent: int) -> Column:
    """The same as ``votes`` for the smallest set that one of ``size`` can be linked with."""
    smallest = F.ceil(size * percent / 100)
    return F.greatest(F.lit(1), F.floor((100 - percent) * smallest / 100))


def shingled(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``size``, a ``digest`` of the set and its first ``shingles``; sets that may be joined by subsets have all."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                sets = [shingle_set((text or "").encode(), words) for text in part.column("text").to_pylist()]
                held = [s if len(s) <= MOST_FOR_SUBSETS else s[:first_shingles(len(s), percent)] for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in held], pa.list_(pa.int64()))], ["doc_id", "size", "digest", "shingles"])

    return docs.mapInArrow(build, "doc_id bigint, size bigint, digest binary, shingles array<bigint>")


def partner_sizes(size: int, percent: int) -> list[tuple[int, int]]:
    """Sizes of sets that one of ``size`` can be linked with, each with the number of shingles to share. Equal sets are left out."""
    sizes = range(-(-percent * size // 100), size * 100 // percent + 1)
    found = ((other, -(-percent * (size + other) // (100 + percent))) for other in sizes)
    return [(other, shared) for other, shared in found if shared <= min(size, other) and (other, shared) != (size, size)]


def subset_rows(size: int, percent: int) -> int:
    return sum(math.comb(size, shared) for _, shared in partner_sizes(size, percent))


def boundary(sets: DataFrame, percent: int) -> int:
    """The size from which on sets scan lists.

    A set joined by subsets costs a row for each. One that is listed costs a row per list, moved twice, and its
    shingles once more to confirm links. Sets just below the boundary are listed too, for the large ones to find.
    """
    sizes = dict(sets.groupBy(F.least("size", F.lit(MOST_FOR_SUBSETS + 1))).count().collect())
    def cost(limit: int) -> int:
        least = -(-percent * limit // 100)
        return (sum(n * subset_rows(size, percent) for size, n in sizes.items() if size < limit)
                + sum(n * (2 * first_shingles(size, percent) + size) for size, n in sizes.items() if size >= least))
    return min(range(1, MOST_FOR_SUBSETS + 2), key=cost)


@lru_cache(maxsize=256)
def left_out(size: int, shared: int) -> np.ndarray:
    """For each subset of ``shared`` out of ``size`` elements, the places of the others."""
    return np.array(list(combinations(range(size), size - shared)), np.int64).reshape(math.comb(size, shared), size - shared)


def subset_links(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all linked ``sets`` of fewer than ``limit`` shingles, directly or through others."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(batch.column("doc_id"), batch.column("shingles")):
                held = np.array(shingles.as_py(), np.int64).view(np.uint64)
                # A subset's key is the sum of its elements' hashes, in two independent halves.
                halves = np.stack([mixed(held), mixed(held ^ np.uint64(0x5851F42D4C957F2D))], 1)
                for other, shared in partner_sizes(len(held), percent):
                    if other < limit:
                        low, high = sorted((len(held), other))
                        found = halves.sum(0, dtype=np.uint64) - halves[left_out(len(held), shared)].sum(1, dtype=np.uint64)
                        found = mixed(found + np.uint64(low << 32 | high)).view(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(found), doc_id.as_py())), pa.array(np.full(len(found), len(held) == low)),
                             pa.array(found[:, 0]), pa.array(found[:, 1])], ["doc_id", "is_low", "key", "rest"])

    small = sets.where(F.col("size") < limit).select("doc_id", "shingles")
    subsets = staged(small.mapInArrow(keys, "doc_id bigint, is_low boolean, key bigint, rest bigint"), "shingle-subsets")
    # Any two sets of the lower size share enough; those of the higher size do with each of the lower size.
    hubs = (subsets.groupBy("key", "rest").agg(F.min(F.when(F.col("is_low"), F.col("doc_id"))).alias("hub"), F.count("*").alias("n"))
                   .where("n > 1 and hub is not null").drop("n"))
    return subsets.join(hubs, ["key", "rest"]).where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()


def listed(sets: DataFrame, limit: int, percent: int) -> DataFrame:
    """Inverted lists: ``shingle``, ``doc_id``, ``size`` and the ``weight`` of the set.

    Only sets remain that share enough of their first shingles with others to be linked with a set of ``limit`` shingles or more.
    """
    lacking = F.floor((100 - percent) * F.col("size") / 100).cast("int")
    first = F.slice("shingles", F.lit(1), lacking + F.greatest(F.lit(1), lacking))
    rows = staged(sets.where(F.col("size") >= -(-percent * limit // 100)).select("doc_id", "size", F.explode(first).alias("shingle")), "shingle-lists")
    met = rows.groupBy("shingle").agg(F.count("*").alias("met")).where("met > 1")
    rows = staged(rows.join(met, "shingle"), "shared-lists")
    able = (rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.sum("met").alias("weight"), F.first("size").alias("of_size"))
                .where(F.col("n") >= fewest_votes(F.col("of_size"), percent)).select("doc_id", "weight"))
    return staged(rows.drop("met").join(able, "doc_id"), "open-lists")


def central_pairs(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of each set with the central sets of its lists in ``rare`` that other components hold.

    Shingles of its own come first in a set's order, so the set with the largest part ``left`` behind a shared one differs
    least from the others of the list. A large group of linked sets becomes one component this way, with a few pairs for each set.
    """
    central = F.struct((F.col("left") / F.col("size")).alias("part"), "doc_id", "size", "left", "component")
    hubs = (rare.groupBy("shingle", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))).agg(F.max(central).alias("hub"))
                .select("shingle", "hub"))
    return (rare.join(hubs, "shingle")
                .where((F.col("component") != F.col("hub.component"))
                       & linked(F.least("left", "hub.left"), F.col("size"), F.col("hub.size"), percent))
                .select(F.col("doc_id").alias("a"), F.col("hub.doc_id").alias("b")).distinct())


def list_links(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all linked sets in ``lists``, directly or through others. ``sets`` has their ``shingles``."""
    hubs = (lists.groupBy("shingle", F.pmod(F.xxhash64("doc_id"), F.lit(HUBS))).agg(F.max(F.struct("weight", "doc_id", "size")).alias("hub"))
                 .select("shingle", F.col("hub.doc_id").alias("hub"), F.col("hub.size").alias("hub_size")))
    enough = F.greatest(F.lit(1), F.floor((100 - percent) * F.least("size", "hub_size") / 100))
    spokes = (lists.join(hubs, "shingle").where("doc_id != hub").groupBy("doc_id", "hub")
                   .agg(F.count("*").alias("shared"), F.first("size").alias("size"), F.first("hub_size").alias("hub_size"))
                   .where(F.col("shared") >= enough).select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    is_link = linked(F.col("shared"), F.col("size_a"), F.col("size_b"), percent)
    first = staged(overlap(spokes, sets).where(is_link).select("a", "b"), "central-links")

    groups = components(first).withColumnRenamed("node", "doc_id")
    placed = staged(lists.join(groups, "doc_id", "left").select("shingle", "doc_id", "size", F.coalesce("component", "doc_id").alias("component")), "placed-lists")
    split = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    unsettled = staged(placed.join(split, "shingle").groupBy("doc_id", "component").agg(F.count("*").alias("n"), F.first("size").alias("size"))
                             .where(F.col("n") >= fewest_votes(F.col("size"), percent)).select("doc_id", "component"), "unsettled-sets")
    rare = rarest_shingles(sets.join(unsettled.select("doc_id"), "doc_id"), percent)
    rare = staged(rare.join(unsettled, "doc_id"), "rare-lists")
    found = first.unionByName(staged(overlap(central_pairs(rare, percent), sets).where(is_link).select("a", "b"), "rare-links"))
    groups = components(found).withColumnRenamed("node", "doc_id")
    rare = rare.drop("component").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    return found.unionByName(overlap(pairs_across(rare, percent), sets).where(is_link).select("a", "b"))


def similar_sets(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Two documents are linked when their sets of shingles of ``words`` words share ``percent`` of their union or more.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = staged(shingled(rows, words, percent), "shingled-texts")
    comparable = signed.where("size > 0 and doc_id is not null")
    classes = staged(comparable.groupBy("digest").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"), F.min("size").alias("size")), "equal-sets")
    copies = (comparable.join(classes.where("last > head"), "digest").where("doc_id > head")
                        .select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    heads = classes.groupBy(F.col("head").alias("doc_id")).agg(F.min("digest").alias("digest"))
    sets = comparable.join(heads, ["doc_id", "digest"])
    limit = boundary(classes, percent)
    lists = listed(sets, limit, percent)
    full = staged(shingle_sets(rows.join(lists.select("doc_id").distinct(), "doc_id"), words).dropDuplicates(["doc_id"]), "shingle-sets")
    links = copies.unionByName(subset_links(sets, limit, percent)).unionByName(list_links(lists, full, percent))
    found = components(links)
    return (signed.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                  .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))
