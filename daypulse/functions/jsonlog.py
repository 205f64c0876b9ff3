"""Column expressions over raw JSON app logs.

A log is a JSON object with a ``common`` object (device and app fields),
either a ``start`` member (a start-up log) or page/action members (an event
log), and ``ts``, the event time in epoch milliseconds. Fields are fetched
by name; everything else in a log is ignored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Route labels of the collector.
START, EVENT, REJECTED = "start", "event", "rejected"

# Reject reasons, in the order they are checked.
MALFORMED, NO_COMMON, NO_MID, NO_TS, BAD_TS = "malformed", "no_common", "no_mid", "no_ts", "bad_ts"

_NO_LIMIT = str(2**31 - 1)
# Standard JSON without the reader's own limits on the length of texts and numbers and on nesting.
STRICT_JSON = {"maxStringLen": _NO_LIMIT, "maxNumLen": _NO_LIMIT, "maxNestingDepth": _NO_LIMIT,
               "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARK = uuid.uuid4().hex

_INTEGER_TEXT = r"^-?[0-9]+\z"
# The event times that a timestamp in microseconds can hold, about 290,000 years either way.
MIN_TS_MS, MAX_TS_MS = -9223372036854775, 9223372036854775


def strict_parse(value: Column, schema: T.StructType) -> Column:
    """``value`` read as one log of ``schema``; ``parsed_log`` and ``is_json_object`` take the result.

    The text is read inside an array, with a mark behind it that no log can hold. Only one
    well-formed value in front of the mark leaves an array of two, so truncated
    text and anything behind the log show up in the same parse that gives its fields.
    """
    inside = F.concat(F.lit("["), value, F.lit(f',{{"ts":"{_MARK}"}}]'))
    return F.from_json(inside, T.ArrayType(schema), STRICT_JSON)


def parsed_log(parsed: Column) -> Column:
    return F.get(parsed, F.lit(0))


def is_json_object(parsed: Column) -> Column:
    """True when the parsed text is one well-formed JSON object (not an array,
    scalar, ``null``, blank or truncated text)."""
    marked = (F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["ts"] == _MARK)
    return F.coalesce(marked, F.lit(False)) & parsed_log(parsed).isNotNull()


def route(is_object: Column, parsed_start: Column) -> Column:
    """Collector route of a raw line: start-up when ``start`` is present and
    is neither JSON null nor the empty string, otherwise event; lines that
    are not JSON objects (``is_object`` false) are rejected."""
    return (F.when(~is_object, F.lit(REJECTED))
            .when(parsed_start.isNotNull() & (parsed_start != F.lit("")), F.lit(START))
            .otherwise(F.lit(EVENT)))


def integer_or_null(text: Column) -> Column:
    """A JSON integer, or a string holding one, as bigint; else null."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast("bigint"))


def event_time_ms(text: Column) -> Column:
    """``ts`` as epoch milliseconds when it is an integer with a calendar day."""
    ts = integer_or_null(text)
    return F.when(ts.between(MIN_TS_MS, MAX_TS_MS), ts)


def reject_reason(is_object: Column, parsed: Column) -> Column:
    """First failing check of a start-up log, or null when it is valid.

    Only what a device day needs is checked: an object ``common`` with a
    non-null ``mid`` and an integer ``ts``. Other fields never reject.
    """
    ts_text = parsed["ts"]
    return (F.when(~is_object, F.lit(MALFORMED))
            .when(parsed["common"].isNull(), F.lit(NO_COMMON))
            .when(parsed["common"]["mid"].isNull(), F.lit(NO_MID))
            .when(ts_text.isNull(), F.lit(NO_TS))
            .when(event_time_ms(ts_text).isNull(), F.lit(BAD_TS)))
