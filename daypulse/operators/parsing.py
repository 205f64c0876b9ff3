"""Parse start-up logs into typed columns, splitting valid rows from rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypulse import schemas
from daypulse.functions import jsonlog, timecols
from daypulse.operators.computed import with_columns_once

_P = "_log"
_OBJ = "_is_object"
_PARSED = "_parsed"


def with_parsed(logs: DataFrame, value_col: str = "value", schema=schemas.START_LOG_JSON) -> DataFrame:
    """Add ``_is_object`` and the parsed log ``_log`` from one parse.

    The parse comes out of a one-element ``inline``: filters on it stay above
    it, so Catalyst cannot push a filter below the parse and copy the JSON
    parse into the filter condition once for every use.
    """
    parsed = with_columns_once(logs, {_PARSED: jsonlog.strict_parse(F.col(value_col), schema)})
    return parsed.select(*logs.columns, jsonlog.is_json_object(F.col(_PARSED)).alias(_OBJ), jsonlog.parsed_log(F.col(_PARSED)).alias(_P))


def with_parsed_events(logs: DataFrame) -> DataFrame:
    """``with_parsed`` for event logs, whose lists and page stay variants: one odd element leaves the others as they are."""
    # Otherwise a member named twice would make the whole list unreadable.
    logs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_parsed(logs, schema=schemas.EVENT_LOG_JSON)


def elements(listed: Column, *fields: str) -> Column:
    """The elements of a log's list with their ``fields`` as text; none if it is no list."""
    as_text = lambda e: F.struct(*(F.try_variant_get(e, f"$.{field}", "string").alias(field) for field in fields))
    return F.transform(F.coalesce(F.try_variant_get(listed, "$", "array<variant>"), F.array().cast("array<variant>")), as_text)


def with_reject_reason(logs: DataFrame, value_col: str = "value",
                       schema=schemas.START_LOG_JSON) -> DataFrame:
    """Add the parsed log (``_log``) and the first failing check (``reason``).

    One JSON parse per row; the same parsed struct feeds every later column.
    """
    return with_reason(with_parsed(logs, value_col, schema))


def with_reason(parsed: DataFrame) -> DataFrame:
    """Add the first failing check to a frame made by ``with_parsed``."""
    return parsed.withColumn("reason", jsonlog.reject_reason(F.col(_OBJ), F.col(_P)))


def _device_columns(zone: str = "UTC") -> list[Column]:
    common = F.col(_P)["common"]
    ts = jsonlog.event_time_ms(F.col(_P)["ts"])
    wall = timecols.local_wallclock_ms(ts, zone)
    return [common["mid"].alias("mid"), common["uid"].alias("uid"), common["ar"].alias("ar"),
            common["ch"].alias("ch"), common["vc"].alias("vc"),
            timecols.day_of(wall).alias("dt"), timecols.hour_of(wall).alias("hr"), ts.alias("ts")]


def device_columns(zone: str = "UTC") -> list[Column]:
    """DAU fields of a frame made by ``with_reject_reason``."""
    return _device_columns(zone)


def device_days(logs: DataFrame, keep: list[str], zone: str = "UTC",
                value_col: str = "value") -> DataFrame:
    """Valid start-up logs as DAU fields (mid uid ar ch vc dt hr ts).

    ``keep`` names input columns to carry along (ordering keys such as
    partition/offset or line_id). Rows failing a check are dropped here;
    ``rejects`` lists them.
    """
    checked = with_reject_reason(logs, value_col)
    return (checked.where(F.col("reason").isNull())
                   .select(*[F.col(c) for c in keep], *_device_columns(zone)))


def rejects(logs: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """Start-up logs that cannot become a device day, with their reason."""
    checked = with_reject_reason(logs, value_col)
    return checked.where(F.col("reason").isNotNull()).select(*keep, "reason", value_col)


def split_device_days(logs: DataFrame, keep: list[str], zone: str = "UTC",
                      value_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """Both outputs of one check: (valid DAU fields, rejects with reason)."""
    return device_days(logs, keep, zone, value_col), rejects(logs, keep, value_col)


def typed_start_logs(records: DataFrame, keep: list[str]) -> DataFrame:
    """Valid start-up records with every common and start field typed.

    Text fields keep their JSON text exactly (escapes decoded, numbers as
    digits); start's counters become bigint when they are integers or
    integer strings, else null.
    """
    checked = with_reject_reason(records)
    log = F.col(_P)
    ts = jsonlog.event_time_ms(log["ts"])
    wall = timecols.utc_wallclock_ms(ts)
    cols = [log["common"][f].alias(f) for f in schemas.COMMON_OUTPUT]
    cols.append(log["start"]["entry"].alias("entry"))
    cols += [jsonlog.integer_or_null(log["start"][f]).alias(f) for f in schemas.START_FIELDS[1:]]
    cols += [ts.alias("ts"), timecols.day_of(wall).alias("dt"), timecols.hour_of(wall).alias("hr")]
    return checked.where(F.col("reason").isNull()).select(*keep, *cols)
