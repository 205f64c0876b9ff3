"""Tool calls of chats, linked to their results and written as canonical JSON.

Calls and results arrive as separate messages, not always in order. They are
joined by conversation and call identifier, arguments are checked against the
tool's parameters, and every message gets a sort key under which a result follows its
call. Keys are worked out per message, so a conversation of any length is never
gathered in one place.

Results: a call without a result has the status ``unanswered``, a result without
a call ``orphan``; of calls or results that repeat an identifier the earliest
is linked and the others are ``repeated``; a message without an identifier is
``unanswered`` or ``orphan``; arguments that are no JSON object are an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a parameter's declared type appears in the schema of a JSON value.
JSON_TYPES = {"string": "^STRING", "integer": "^BIGINT", "number": "^(BIGINT|DOUBLE|DECIMAL)", "boolean": "^BOOLEAN",
              "object": "^OBJECT", "array": "^ARRAY"}

# Strict JSON with strings of any length; the reader's own limit is 20 million characters.
READ_JSON = {"maxStringLen": str(2**31 - 1), "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with ``arguments`` (map of JSON values) under ``parameters`` (name, type, required)."""
    fits = lambda p, found: F.coalesce(*(F.when(p["type"] == kind, found.rlike(pattern)) for kind, pattern in JSON_TYPES.items()),
                                       F.lit(True))
    missing = F.transform(F.filter(parameters, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"])),
                          lambda p: F.concat(F.lit("missing "), p["name"]))
    wrong = F.transform(F.filter(parameters, lambda p: F.map_contains_key(arguments, p["name"])
                                 & ~fits(p, F.element_at(arguments, p["name"]))),
                        lambda p: F.concat(F.lit("wrong type of "), p["name"]))
    unknown = F.transform(F.filter(F.map_keys(arguments), lambda k: ~F.exists(parameters, lambda p: p["name"] == k)),
                          lambda k: F.concat(F.lit("unknown "), k))
    return F.array_sort(F.concat(missing, wrong, unknown))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per message of ``messages`` that is a call or a result.

    ``messages``: ``conv_id``, ``turn``, ``kind`` (``call`` or ``result``), ``call_id``, ``name`` and ``body``, the
    arguments or the result. ``tools``: ``name`` and ``parameters`` (array of name, type, required).
    Returns ``conv_id``, ``turn``, ``kind``, ``call_id``, ``status``, ``errors``, the sort key ``place`` and ``json``.
    """
    rows = messages.select("conv_id", "turn", "kind", "call_id", "name", "body")
    key = ["conv_id", "call_id"]
    first = (rows.where("call_id is not null").groupBy(*key)
                 .agg(F.min(F.when(F.col("kind") == "call", F.struct("turn", "body"))).alias("call"),
                      F.min(F.when(F.col("kind") == "result", F.struct("turn", "body"))).alias("result")))
    first = first.select(F.col("conv_id").alias("of_conv"), F.col("call_id").alias("of_call"), "call", "result")
    linked = rows.join(first, F.col("conv_id").eqNullSafe(F.col("of_conv")) & (F.col("call_id") == F.col("of_call")), "left")
    is_call = F.col("kind") == "call"
    own, other = F.when(is_call, F.col("call")).otherwise(F.col("result")), F.when(is_call, F.col("result")).otherwise(F.col("call"))
    status = (F.when(own.isNotNull() & ~F.struct("turn", "body").eqNullSafe(own), "repeated")
               .when(other.isNotNull(), "linked").when(is_call, "unanswered").otherwise("orphan"))
    after = F.struct(F.when(is_call, F.col("turn")).otherwise(F.greatest("turn", "call.turn")).alias("turn"),
                     F.when(is_call, 0).otherwise(1).alias("step"))

    known = tools.select(F.col("name").alias("tool"), "parameters")
    checked = linked.select("conv_id", "turn", "kind", "call_id", "name", "body", status.alias("status"), after.alias("place"))
    checked = checked.join(known, is_call & (F.col("name") == F.col("tool")), "left")
    value = F.from_json("body", "variant", READ_JSON)
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    arguments = F.transform_values(F.from_json("body", "map<string, variant>", READ_JSON), lambda _, v: F.schema_of_variant(v))
    errors = (F.when(~is_call, F.array().cast("array<string>"))
               .when(F.col("tool").isNull(), F.array(F.lit("unknown tool")))
               .when(~is_object, F.array(F.lit("arguments are no object")))
               .otherwise(argument_errors(arguments, F.col("parameters"))))
    # A parsed JSON object has its members in the order of their names, as the structs here do.
    body = F.coalesce(value, F.col("body").cast("variant"))
    written = lambda *members: F.to_json(F.struct(*members), {"ignoreNullFields": "false"})
    call_id = F.col("call_id").alias("id")
    json = F.when(is_call, written(body.alias("arguments"), call_id, "name")).otherwise(written(body.alias("content"), call_id))
    return checked.select("conv_id", "turn", "kind", "call_id", "status", errors.alias("errors"), "place", json.alias("json"))
