"""Helpers for long column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once per row.

    An expression that a lambda refers to is otherwise worked out again for
    every element that the lambda sees.
    """
    return F.transform(F.array(value), then)[0]
