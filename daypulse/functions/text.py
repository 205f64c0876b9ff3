"""Token matching and highlighting over text columns.

A token is a maximal run of Unicode letters and digits, compared in lower
case. Accents and scripts are kept as they are: ``café`` is not ``cafe``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a maximal run of Unicode letters and digits (Java regex).
TOKEN_REGEX = r"[\p{L}\p{N}]+"
_TOKEN_PY = re.compile(r"[^\W_]+")


def tokens(text: Column) -> Column:
    """All tokens of ``text`` in order, lower-cased (null for null text)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_REGEX), 0), lambda t: F.lower(t))


def token_set(text: Column) -> Column:
    return F.array_distinct(tokens(text))


def query_tokens(text: str | None) -> list[str]:
    """Distinct lower-cased tokens of a query text, in first-seen order.

    A parameter is tokenised on the driver; ``tokens`` tokenises columns.
    """
    if text is None:
        return []
    seen: dict[str, None] = {}
    for tok in _TOKEN_PY.findall(text):
        seen.setdefault(tok.lower(), None)
    return list(seen)


# Runs of token characters or of everything else; joined back they are the text.
RUN_REGEX = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"


def highlight(text: Column, query: Column) -> Column:
    """``text`` with every token whose lower case is in ``query`` (an array of
    lower-cased tokens) wrapped in ``<em>..</em>``; all else unchanged."""
    runs = F.regexp_extract_all(text, F.lit(RUN_REGEX), 0)
    marked = F.transform(runs, lambda r: F.when(F.array_contains(query, F.lower(r)),
                                                F.concat(F.lit("<em>"), r, F.lit("</em>"))).otherwise(r))
    return F.array_join(marked, "")
