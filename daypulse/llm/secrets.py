"""Secret scanning with a trigram inverted index.

Most rules name words that a match must contain, and most documents hold none
of them. Each rule's pattern is turned into a Boolean query over trigrams:
alternatives, each a set of trigrams that all have to occur. An index lists the
documents of every trigram that some rule asks for; intersecting those lists
gives the candidates, and only they are searched with the pattern itself. A
rule with an alternative that needs no trigram is searched in every document.

Trigrams are compared in lower case, so the index serves patterns of either
case. Results: a null or empty text has no spans; repeated rows are each
searched; spans are code points, the end exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _constants as sre
from re import _parser as sre_parser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypulse.llm.staging import staged


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int
    least: int


# In the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, one of which every match of ``pattern`` holds in full.

    An empty set among them means that some match needs no trigram at all.
    """
    def follow(states: set, items) -> set:
        # A state is the trigrams seen so far and the last two characters if they are certain.
        for op, value in items:
            if op is sre.LITERAL:
                states = {(seen | {tail + chr(value).lower()} if len(tail) == 2 else seen, (tail + chr(value).lower())[-2:])
                          for seen, tail in states}
            elif op is sre.SUBPATTERN:
                states = follow(states, value[-1])
            elif op is sre.BRANCH:
                states = set().union(*(follow(states, branch) for branch in value[1]))
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT, sre.POSSESSIVE_REPEAT):
                least, most, body = value
                if (least, most) == (0, 1):
                    states = states | follow(states, body)
                else:
                    for _ in range(min(least, 3)):
                        states = follow(states, body)
                    states = states if least == most <= 3 else {(seen, "") for seen, _ in states}
            elif op is not sre.AT:
                states = {(seen, "") for seen, _ in states}
        return states

    found = {seen for seen, _ in follow({(frozenset(), "")}, sre_parser.parse(pattern))}
    return sorted((q for q in found if not any(other < q for other in found)), key=sorted)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings: a row (``trigram``, ``doc_id``) for each of ``trigrams`` that a text holds."""
    text = F.lower("text")
    held = F.array_compact(F.array(*(F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose trigram query it meets."""
    wanted = [(kind, n, t, len(q)) for kind, alternatives in queries.items() for n, q in enumerate(alternatives) for t in q]
    terms = index.sparkSession.createDataFrame(wanted, "kind string, alternative int, trigram string, needed int")
    # The terms come from the rules, so their number doesn't grow with the documents.
    met = (index.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "alternative", "needed")
                .agg(F.size(F.collect_set("trigram")).alias("held")).where("held = needed"))
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def masked_text(text: str, spans: list[tuple[int, int]], by: str) -> str:
    """``text`` with ``by`` in place of the ``spans``, given in order; those that overlap are replaced together."""
    gaps, end = [], 0
    for start, stop in spans:
        if start >= end:
            gaps.append(text[end:start])
        end = max(end, stop)
    return by.join([*gaps, text[end:]])


def marked(docs: DataFrame, row: Column, rules: tuple[Rule, ...], by: str | None = None) -> DataFrame:
    """``row`` of every row of ``docs`` with the ``spans`` found in its text, ordered by start, then by rule.

    With ``by`` there is also ``masked``, the text with ``by`` in place of its secrets.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    everywhere = {kind for kind, query in queries.items() if frozenset() in query}
    indexed = {kind: query for kind, query in queries.items() if kind not in everywhere}
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", row.alias("row"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(n, rule, re.compile(rule.pattern)) for n, rule in enumerate(rules)]
        for batch in batches:
            spans, masked = [], []
            for text, kinds in zip(batch.column("text").to_pylist(), batch.column("kinds").to_pylist()):
                found = [(m.start(), n, m.end()) for n, rule, pattern in compiled
                         if rule.kind in everywhere or rule.kind in (kinds or ())
                         for m in pattern.finditer(text or "") if len(m[rule.group]) >= rule.least]
                found.sort()
                spans.append([{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in found])
                if by is not None:
                    masked.append(masked_text(text, [(start, end) for start, _, end in found], by) if found else text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, SPANS_ARROW), pa.array(masked or [None] * len(spans), pa.string())],
                                             ["row", "spans", "masked"])

    if indexed:
        trigrams = sorted({t for query in indexed.values() for q in query for t in q})
        index = staged(trigram_index(rows, trigrams), "trigram-index")
        found = staged(candidates(index, indexed), "secret-candidates").withColumnRenamed("doc_id", "candidate")
        rows = rows.join(found, F.col("doc_id").eqNullSafe(F.col("candidate")), "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    schema = T.StructType([rows.schema["row"], T.StructField("spans", SPANS), T.StructField("masked", T.StringType())])
    return rows.select("text", "kinds", "row").mapInArrow(search, schema)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) per row of ``docs``."""
    return marked(docs, F.col("doc_id").cast("bigint"), rules).select(F.col("row").alias("doc_id"), "spans")


SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, by: str = "[secret]") -> DataFrame:
    """``docs`` with ``by`` in place of every secret; secrets that overlap are replaced together."""
    found = marked(docs, F.struct("*"), rules, by)
    return found.select(*(F.col("masked" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns))
