"""Compute expensive columns once, even when later filters use them.

Catalyst pushes a filter below the projection that defines the columns it
reads, copying their expressions into the condition; an expensive
expression (a JSON parse, tokenising a long text) would then run once in
the filter and again in the projection. Columns added through a
one-element ``inline`` (a generator) cannot be copied that way, so they
are computed exactly once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``df`` plus ``columns``, each evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
