"""Training-corpus pipeline: documents in, token ids out.

Each stage gets all documents that the stage before it kept and returns them with
the same columns; the last one returns token ids. The result of a stage is written and read
back before the next one starts, so a stage can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import decontamination, neardups, pieces, quality, queries, secrets
from daypulse.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = queries.quality_model(docs, queries.table(spark, sf_dir, "labels"))
    scored = quality.with_score(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") >= queries.GOOD).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id stay."""
    dropped = neardups.near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(staged(dropped, "near-duplicates"), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, queries.table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(staged(leaks, "benchmark-leaks"), "doc_id", "left_anti").select(docs.columns)


def masked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a mark in place of each secret, and their new lengths."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    encoded = pieces.encode_documents(docs, queries.piece_model())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", masked_documents),
    ("token encoding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
