"""Importance resampling: draws the documents that look most like a target text.

Words and runs of words are hashed into a fixed number of buckets. How much more
often a bucket occurs in the target than in the corpus gives its gain, and a document
weighs the sum of the gains of its features. Seeded noise is added to the
weights, so that taking the highest scores samples by weight without repeats.

The highest scores are found without sorting them all. A quantile sketch brackets
the lowest score to be drawn, exact counts above and inside the bracket
confirm it or widen it, and only the scores inside are sorted.

Results: null and empty texts have no features and weigh 0; documents with too few
words or without a ``doc_id`` are never drawn; repeated rows are each scored and
counted, and take neighbouring ranks; an empty target favours what is rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse.llm.staging import staged
from daypulse.operators.positions import with_positions

PIECE = 1 << 20  # bytes of a long text split into words at once
# A-Z turn into a-z; digits, a-z and every byte of a character beyond ASCII stay; the rest parts words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
# Entries of the quantile sketch; its error is one part in as many.
SKETCH = 10_000


def feature_hashes(text: bytes, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Checksums of the runs of 1 to ``longest`` words, as (words in a run, checksums), for a piece of the text at a time."""
    text = text.translate(LETTERS)
    begin, before = 0, []
    while begin < len(text):
        end = text.find(b" ", begin + PIECE)
        end = len(text) if end < 0 else end
        words = before + text[begin:end].split()
        hashes = list(map(crc32, words))
        yield 1, np.array(hashes[len(before):], np.int64)
        for length in range(2, longest + 1):
            hashes = [crc32(b" " + word, run) for run, word in zip(hashes, words[length - 1:])]
            yield length, np.array(hashes[max(0, len(before) - length + 1):], np.int64)
        begin, before = end, words[max(0, len(words) - longest + 1):]


def feature_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("data"):
                for _, hashes in feature_hashes(text.as_py(), longest):
                    counts += np.bincount(hashes % buckets, minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select(text_bytes()).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary").alias("data")


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier each bucket is in the target, rounded down."""
    share = (target + 1.0) * (corpus.sum() + float(len(corpus))) / ((corpus + 1.0) * (target.sum() + float(len(target))))
    return np.floor(1000 * np.log(share)).astype(np.int64)


def weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` per row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in zip(found, batch.column("data")):
                for length, hashes in feature_hashes(text.as_py(), longest):
                    row += (len(hashes) if length == 1 else 0, len(hashes), gains[hashes % len(gains)].sum())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.T)], ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes())
    return rows.mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by ``seed`` and ``doc_id``."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296))).cast("bigint")


def bracket(scores: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """Scores ``low`` and ``high`` around the ``wanted``-th highest of ``total``, and how many lie above ``high``."""
    margin = 2 / SKETCH
    while True:
        ends = [max(0.0, 1 - wanted / total - margin), min(1.0, 1 - wanted / total + margin)]
        quantiles, least, most = scores.agg(F.percentile_approx("score", ends, SKETCH), F.min("score"), F.max("score")).first()
        low, high = least if ends[0] == 0 else quantiles[0], most if ends[1] == 1 else quantiles[1]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        margin *= 8


def ranked(scores: DataFrame, wanted: int) -> DataFrame:
    """``scores`` with ``rank``, 1 for the highest; lower ``doc_id`` first among equals, null beyond ``wanted``."""
    total = scores.count()
    if not wanted:
        return scores.withColumn("rank", F.lit(None).cast("bigint"))
    partitions = int(scores.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("doc_id"), F.asc("n_features")]
    low, high, above = bracket(scores, wanted, total)
    inside = with_positions(scores.where(F.col("score").between(low, high)), order, partitions)
    last = inside.where(F.col("pos") == wanted - above).first()
    in_reach = (F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & (F.col("doc_id") <= last["doc_id"]))
    # Repeated rows can share the last place, so a few more than wanted may be in reach.
    drawn = with_positions(scores.where(in_reach), order, partitions, "rank")
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scores.where(~in_reach).withColumn("rank", F.lit(None).cast("bigint")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and the ``rank`` of those drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn, rounded down.
    ``docs`` and ``target`` have a column ``text``; features are runs of 1 to ``longest`` words.
    """
    gains = bucket_gains(feature_counts(docs, buckets, longest), feature_counts(target, buckets, longest))
    scores = weights(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scores = staged(scores, "importance-scores")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = ranked(scores.where(able), percent * scores.where(able).count() // 100)
    return drawn.unionByName(scores.where(~able).withColumn("rank", F.lit(None).cast("bigint"))).drop("n_words")
