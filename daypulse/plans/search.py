"""Searches over the movie document collection and long prose documents.

Tokens are maximal runs of Unicode letters and digits compared in lower
case; terms compare exactly against actor names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daypulse.operators import positions, search
from daypulse.sources.tables import read_table

DEFAULT_TEXT, DEFAULT_TERM = "red", "lin mo"


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_docs")


def text_match(spark: SparkSession, tables_dir: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Documents whose name shares a token with ``text``; distinct tokens matched."""
    return search.text_match(_docs(spark, tables_dir), text)


def term_filter(spark: SparkSession, tables_dir: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Documents with an actor named exactly ``term``; matching elements counted."""
    return search.term_filter(_docs(spark, tables_dir), term)


def bool_search(spark: SparkSession, tables_dir: str, text: str = DEFAULT_TEXT,
                term: str = DEFAULT_TERM) -> DataFrame:
    """Documents matching ``text`` on name and holding actor ``term``, unordered."""
    return search.bool_hits(_docs(spark, tables_dir), text, term).select("id", "name", "doubanScore")


def field_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents by score descending, missing scores last, ties by id."""
    docs = _docs(spark, tables_dir).select("id", "doubanScore")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranked = positions.with_positions(docs, search.score_order(), partitions)
    return ranked.select("pos", "id", "doubanScore")


def search_page(spark: SparkSession, tables_dir: str, text: str = DEFAULT_TEXT, term: str = DEFAULT_TERM,
                skip: int = 0, size: int = 20) -> DataFrame:
    """One page of a search's sorted hits with their positions."""
    hits = search.bool_hits(_docs(spark, tables_dir), text, term).select("id", "name", "doubanScore")
    return search.page(hits, skip, size).select("pos", "id", "name", "doubanScore")


def highlight(spark: SparkSession, tables_dir: str, text: str = DEFAULT_TEXT) -> DataFrame:
    """Matching names with query tokens wrapped in ``<em>`` tags."""
    return search.highlight(_docs(spark, tables_dir), text)


def movie_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every search request: match, term filter, sort, page and highlight."""
    requests = read_table(spark, tables_dir, "search_requests")
    max_rank = requests.agg(F.max(F.col("skip") + F.col("size"))).first()[0] or 0
    return search.request_pages(requests, _docs(spark, tables_dir), int(max_rank))


def search_hit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits per search request before paging."""
    return search.request_hit_counts(read_table(spark, tables_dir, "search_requests"), _docs(spark, tables_dir))


def doc_text_search(spark: SparkSession, tables_dir: str, text: str = "the") -> DataFrame:
    """Documents containing a query token, with the token occurrence count."""
    return search.token_occurrences(read_table(spark, tables_dir, "documents"), text)


# ---- DuckDB statements of the same results, used as tests ----

_NAME_TOKENS = "list_distinct(list_transform(regexp_extract_all(name, '[\\p{L}\\p{N}]+'), lambda t: lower(t)))"
_TEXT_TOKENS = "list_distinct(list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+'), lambda t: lower(t)))"

NAME_MATCH_RED_SQL = f"""
SELECT id, CAST(len(list_intersect({_NAME_TOKENS}, ['red'])) AS INTEGER) AS matched
FROM movie_docs WHERE len(list_intersect({_NAME_TOKENS}, ['red'])) > 0
"""

TERM_LIN_MO_SQL = """
SELECT id, CAST(len(list_filter(actorList, lambda a: a.name = 'lin mo')) AS INTEGER) AS occurrences
FROM movie_docs WHERE len(list_filter(actorList, lambda a: a.name = 'lin mo')) > 0
"""

_BOOL_RED_LIN_MO = (f"len(list_intersect({_NAME_TOKENS}, ['red'])) > 0 "
                    "AND len(list_filter(actorList, lambda a: a.name = 'lin mo')) > 0")

BOOL_RED_LIN_MO_SQL = f"SELECT id, name, doubanScore FROM movie_docs WHERE {_BOOL_RED_LIN_MO}"

SORTED_POSITIONS_SQL = """
SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS pos, id, doubanScore FROM movie_docs
"""

FIRST_PAGE_RED_LIN_MO_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY doubanScore DESC NULLS LAST, id) AS pos, id, name, doubanScore
  FROM movie_docs WHERE {_BOOL_RED_LIN_MO}
) WHERE pos <= 20
"""

_RUNS = "regexp_extract_all({c}, '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+')"
_MARK = "array_to_string(list_transform(" + _RUNS + ", lambda r: CASE WHEN list_contains({q}, lower(r)) THEN '<em>' || r || '</em>' ELSE r END), '')"

HIGHLIGHT_RED_SQL = f"""
SELECT id, {_MARK.format(c='name', q="['red']")} AS highlight
FROM movie_docs WHERE len(list_intersect({_NAME_TOKENS}, ['red'])) > 0
"""

_PAIRS_CTE = f"""
req AS (SELECT request_id, term, skip, size, {_TEXT_TOKENS} AS q FROM search_requests),
pairs AS (
  SELECT r.request_id, r.skip, r.size, r.q, d.id, d.name, d.doubanScore
  FROM req r, movie_docs d
  WHERE len(list_intersect({_NAME_TOKENS.replace('name', 'd.name')}, r.q)) > 0
    AND len(list_filter(d.actorList, lambda a: a.name = r.term)) > 0
)"""

REQUEST_HIT_COUNTS_SQL = "WITH " + _PAIRS_CTE + """
SELECT s.request_id, count(p.id) AS hits FROM search_requests s LEFT JOIN pairs p ON p.request_id = s.request_id
GROUP BY s.request_id
"""

REQUEST_PAGES_SQL = "WITH " + _PAIRS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY doubanScore DESC NULLS LAST, id) AS pos FROM pairs
)
SELECT request_id, CAST(pos AS INTEGER) AS pos, id, name, doubanScore, """ + _MARK.format(c="name", q="q") + """ AS highlight
FROM ranked WHERE pos > skip AND pos <= skip + size
"""

TOKEN_THE_OCCURRENCES_SQL = """
SELECT doc_id, CAST(len(list_filter(list_transform(regexp_extract_all(text, '[\\p{L}\\p{N}]+'), lambda t: lower(t)),
                                    lambda t: t = 'the')) AS BIGINT) AS occurrences
FROM documents WHERE occurrences > 0
"""
