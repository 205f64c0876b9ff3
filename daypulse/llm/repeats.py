"""Removal of passages that repeat within and across documents, by unit hashing.

A unit is a sentence, or a line where a line has no sentence end; it is compared
in lower case with single spaces. Units are grouped by digest over all
documents. The occurrence in the lowest ``doc_id``, furthest to the front, is
kept; later ones are marked with their original offsets. Marked units that
follow one another form a passage, and passages of ``least_words`` words or
more are removed. Shorter repeats, such as common phrases and notices, stay in
the text and are listed with their offsets.

Results: null and empty texts have no units; of repeated rows with one
``doc_id`` nothing tells the copies apart, so they keep the same parts; a null
``doc_id`` ranks first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daypulse.llm.staging import staged

UNIT = re.compile(r"\S[^\n]*?(?:[.!?]+(?=\s)|$)", re.MULTILINE)
UNITS_SCHEMA = "doc_id bigint, unit int, start int, end int, words int, digest binary"


def units(docs: DataFrame) -> DataFrame:
    """One row per unit with its place in the document and a 128-bit digest."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    for n, m in enumerate(UNIT.finditer(text or "")):
                        words = m[0].lower().split()
                        rows.append((doc_id, n, m.start(), m.end(), len(words), xxhash.xxh3_128_digest(" ".join(words))))
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, UNIT_TYPES)], UNIT_NAMES)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(split, UNITS_SCHEMA)


UNIT_NAMES = ["doc_id", "unit", "start", "end", "words", "digest"]
UNIT_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]


def repeated_passages(docs: DataFrame, least_words: int = 30) -> DataFrame:
    """Repeated passages: ``doc_id``, ``start``, ``end``, ``words`` and ``kept_in``, the first document that keeps part of it.

    Those that are ``long`` enough are to be removed.
    """
    all_units = staged(units(docs), "text-units")
    place = F.struct("doc_id", "start")
    first = (all_units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                      .where("first != last").select("digest", "first"))
    later = all_units.join(first, "digest").where(place > F.col("first")).drop("digest")
    # Units of one document that follow one another share their number minus their rank.
    in_order = Window.partitionBy("doc_id").orderBy("unit")
    passages = (later.withColumn("run", F.col("unit") - F.dense_rank().over(in_order))
                     .groupBy("doc_id", "run")
                     .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                          F.min("first.doc_id").alias("kept_in")))
    return passages.withColumn("long", F.col("words") >= least_words).drop("run")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Every document: ``doc_id``, the remaining ``text``, the ``removed`` spans and the shorter repeats that ``stay``."""
    span = F.struct("start", "end", "kept_in")
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.when(F.col("long"), span))).alias("removed"),
                                           F.sort_array(F.collect_list(F.when(~F.col("long"), span))).alias("stay"))
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(spans, "doc_id", "left")
    found = found.select("doc_id", "text", *(F.coalesce(c, F.array()).alias(c) for c in ("removed", "stay")))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["end"])),
                      F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.length("text"))),
                      lambda a, b: F.substring("text", a + 1, b - a))
    text = F.when(F.size("removed") > 0, F.array_join(kept, "")).otherwise(F.col("text"))
    return found.select("doc_id", text.alias("text"), "removed", "stay")
