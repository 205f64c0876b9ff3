"""Document search: token match, exact term filter, score sort, paging.

Name matching works like an inverted index: each document emits its
distinct name tokens, each request its query tokens, and the two meet in an
equi-join on the token. A pair sharing several tokens is kept only on the
first shared token, so no distinct pass is needed. Per-request paging keeps
at most ``skip + size`` hits per request through a ranking window whose
limit Spark applies before the shuffle as well as after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypulse.functions import text as textfn
from daypulse.operators.computed import with_columns_once



def score_order() -> list[Column]:
    """Score descending with missing scores last, then id ascending."""
    return [F.desc_nulls_last("doubanScore"), F.asc("id")]


def name_matches(query: list[str]) -> Column:
    """Distinct query tokens found among the name's tokens (0 for null name)."""
    q = F.array(*[F.lit(t) for t in query]) if query else F.array().cast("array<string>")
    return F.coalesce(F.size(F.array_intersect(textfn.token_set(F.col("name")), q)), F.lit(0))


def term_occurrences(term_col: Column) -> Column:
    """Elements of ``actorList`` named exactly ``term`` (0 for a null list)."""
    return F.coalesce(F.size(F.filter(F.col("actorList"), lambda a: a["name"] == term_col)), F.lit(0))


def text_match(docs: DataFrame, text: str) -> DataFrame:
    query = textfn.query_tokens(text)
    matched = with_columns_once(docs.select("id", "name"), {"matched": name_matches(query).cast("int")})
    return matched.where(F.col("matched") > 0).select("id", "matched")


def term_filter(docs: DataFrame, term: str) -> DataFrame:
    return (docs.select("id", term_occurrences(F.lit(term)).cast("int").alias("occurrences"))
                .where(F.col("occurrences") > 0))


def bool_hits(docs: DataFrame, text: str, term: str) -> DataFrame:
    """Documents matching the text on name and holding the exact term."""
    query = textfn.query_tokens(text)
    return docs.where((name_matches(query) > 0) & (term_occurrences(F.lit(term)) > 0))


def page(hits: DataFrame, skip: int = 0, size: int = 20) -> DataFrame:
    """Hits ``skip+1 .. skip+size`` of the score order, with their position.

    ``orderBy + offset + limit`` plans a top-k per partition and one small
    merge; positions are numbered on those few rows only.
    """
    if size <= 0:
        return hits.limit(0).withColumn("pos", F.lit(0).cast("bigint"))
    top = hits.orderBy(*score_order()).offset(skip).limit(size)
    w = Window.orderBy(*score_order())
    return top.withColumn("pos", (F.row_number().over(w) + skip).cast("bigint"))


def highlight(docs: DataFrame, text: str) -> DataFrame:
    query = textfn.query_tokens(text)
    q = F.array(*[F.lit(t) for t in query]) if query else F.array().cast("array<string>")
    return (docs.where(name_matches(query) > 0)
                .select("id", textfn.highlight(F.col("name"), q).alias("highlight")))


def request_pairs(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """(request, document) pairs where name and text share a token and the
    actor list holds the request's term exactly; one row per pair."""
    req = requests.select("request_id", "term", "skip", "size",
                          textfn.token_set(F.col("text")).alias("q_tokens"))
    req_tokens = req.select("*", F.explode("q_tokens").alias("token"))
    doc_tokens = with_columns_once(docs.select("id", "name", "doubanScore", "actorList"),
                                   {"d_tokens": textfn.token_set(F.col("name"))})
    doc_tokens = doc_tokens.select("*", F.explode("d_tokens").alias("token"))
    pairs = doc_tokens.join(req_tokens, "token")
    first_shared = F.element_at(F.array_intersect(F.col("q_tokens"), F.col("d_tokens")), 1)
    return (pairs.where((F.col("token") == first_shared) & (term_occurrences(F.col("term")) > 0))
                 .drop("token", "d_tokens"))


def request_pages(requests: DataFrame, docs: DataFrame, max_rank: int) -> DataFrame:
    """Each request's page of hits, with positions in its full order.

    ``max_rank`` (the largest skip + size) is a literal limit on the ranking
    window, so Spark keeps only that many rows per request on each map task
    before shuffling: a request matching millions of documents ships
    ``max_rank`` rows per task.
    """
    pairs = request_pairs(requests, docs)
    w = Window.partitionBy("request_id").orderBy(*score_order())
    ranked = pairs.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= max_rank)
    kept = ranked.where((F.col("pos") > F.col("skip")) & (F.col("pos") <= F.col("skip") + F.col("size")))
    return kept.select("request_id", F.col("pos").cast("int").alias("pos"), "id", "name", "doubanScore",
                       textfn.highlight(F.col("name"), F.col("q_tokens")).alias("highlight"))


def request_hit_counts(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Hits per request before paging; 0 for requests without hits."""
    counts = request_pairs(requests, docs).groupBy("request_id").agg(F.count("*").alias("hits"))
    return (requests.select("request_id").join(counts, "request_id", "left")
                    .select("request_id", F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits")))


def token_occurrences(docs: DataFrame, text: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Per document, occurrences of query tokens in the whole text."""
    query = textfn.query_tokens(text)
    q = F.array(*[F.lit(t) for t in query]) if query else F.array().cast("array<string>")
    occurrences = F.size(F.filter(textfn.tokens(F.col(text_col)), lambda t: F.array_contains(q, t)))
    counted = with_columns_once(docs.select(id_col, text_col),
                                {"occurrences": F.coalesce(occurrences, F.lit(0)).cast("bigint")})
    return counted.where(F.col("occurrences") > 0).select(id_col, "occurrences")
