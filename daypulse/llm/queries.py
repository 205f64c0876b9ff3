"""The operators over the stored tables: each query takes ``(spark, tables_dir)``.

Results carry ``doc_id`` or ``page_id`` with counts and digests of what an operator
returned, so that two runs can be compared without their texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.llm import codebooks, decontamination, importance, neardups, pieces, quality, repeats, secrets, setjoin, suffixes, warc
from daypulse.session import run_dir
from daypulse.sources.tables import table_path

# A document counts as good when the model gives it this chance or more.
GOOD = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read all records back: size, digest and record type per page."""
    folder = run_dir(spark, "page-archives")
    index = warc.write_archives(table(spark, tables_dir, "pages"), folder)
    return warc.read_records(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: how many of each kind, and where."""
    found = secrets.find_secrets(table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = secrets.span_text(F.col("spans"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed, 256).alias("base_sha256"),
                        listed.alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def piece_model(folder: str | None = None) -> bytes:
    """The merge-type model in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts per document, with digests of the ids and of the text they decode to."""
    encoded = pieces.encode_documents(table(spark, tables_dir, "documents"), piece_model())
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that repeat earlier ones, with the removed spans and the shorter repeats."""
    docs = table(spark, tables_dir, "documents")
    return repeats.without_passages(docs, repeats.repeated_passages(docs))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 80 percent or more."""
    return neardups.near_duplicates(table(spark, tables_dir, "documents"), words=4, percent=80)


def held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.AdditiveModel:
    """A model of ``labels.quality``, fitted on the documents that aren't held out."""
    return quality.train(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    docs = table(spark, tables_dir, "documents")
    scored = quality.with_score(docs.select("doc_id", "text"), quality_model(docs, table(spark, tables_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere too."""
    cut = suffixes.without_repeats(table(spark, tables_dir, "documents"), length=400)
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An eight-part code for every embedding, with its error, that of its label and a digest of the codebooks."""
    codes, books = codebooks.encode_vectors(table(spark, tables_dir, "embeddings"))
    return codebooks.with_label_errors(codes).select("vec_id", "code", "error", "label_error",
                                                     F.lit(codebooks.codebook_digest(books)).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight as text like the benchmark's, and the ranks of the tenth that is drawn by it."""
    return importance.resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sets of four-word shingles that overlap by 85 percent or more."""
    return setjoin.similar_sets(table(spark, tables_dir, "documents"))
