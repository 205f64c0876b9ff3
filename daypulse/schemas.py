"""Explicit schemas for every table and log shape the jobs read or write."""

from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw logs as the collector receives them: arrival sequence, clock, body.
LOG_LINES = _struct(("line_id", L), ("received_at", T.TimestampType()), ("value", S))

# Records of the start-up and event topics.
TOPIC_RECORDS = _struct(("topic", S), ("partition", I), ("offset", L), ("value", S))

# The same with the time at which the topic received each record.
TIMED_RECORDS = T.StructType([*TOPIC_RECORDS.fields[:3], T.StructField("arrived_at", T.TimestampType()), *TOPIC_RECORDS.fields[3:]])

# Saved consumer positions: the next offset to read, inclusive.
READ_POSITIONS = _struct(("topic", S), ("group_id", S), ("partition", I), ("next_offset", L))

# The fields a DAU row keeps, in stored order.
DAU_FIELDS = ["doc_id", "mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts"]
DAU_ROW = _struct(("doc_id", S), ("mid", S), ("uid", S), ("ar", S), ("ch", S), ("vc", S),
                  ("dt", S), ("hr", S), ("ts", L))

# The daily-device store: DAU rows plus the day each was written.
DAU_DOCS = _struct(("doc_id", S), ("index_day", S), ("mid", S), ("uid", S), ("ar", S),
                   ("ch", S), ("vc", S), ("dt", S), ("hr", S), ("ts", L))

MOVIE_DOCS = T.StructType([
    T.StructField("id", L, True),
    T.StructField("name", S, True),
    T.StructField("doubanScore", T.DoubleType(), True),
    T.StructField("actorList", T.ArrayType(_struct(("name", S)), True), True),
])

DOC_CHANGES = _struct(("id", S), ("ip", S), ("method", S), ("batch_id", L), ("pos", L))

REPORT_REQUESTS = _struct(("request_id", L), ("kind", S), ("date", S), ("id", S))

SEARCH_REQUESTS = _struct(("request_id", L), ("text", S), ("term", S), ("skip", I), ("size", I))

DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))

EVENTS = _struct(("event_id", L), ("ts", T.TimestampNTZType()), ("user_id", L),
                 ("event_type", S), ("value", T.DoubleType()), ("props", S))

# JSON shapes. Every leaf is read as text so that quoted numbers survive and
# numbers keep their decimal digits; integer fields are checked afterwards.
COMMON_FIELDS = ["ar", "ba", "ch", "md", "mid", "os", "uid", "vc"]
# Order of the common fields in parsed output: device, user, then the rest.
COMMON_OUTPUT = ["mid", "uid", "ar", "ba", "ch", "md", "os", "vc"]
START_FIELDS = ["entry", "loading_time", "open_ad_id", "open_ad_ms", "open_ad_skip_ms"]
COMMON_JSON = _struct(*[(f, S) for f in COMMON_FIELDS])
START_JSON = _struct(*[(f, S) for f in START_FIELDS])

# Routing needs `start` as raw text: {} "x" 0 false [] all count as start-up.
ROUTE_JSON = _struct(("common", COMMON_JSON), ("start", S), ("ts", S))
# Parsing a start-up record reads `start` as an object.
START_LOG_JSON = _struct(("common", COMMON_JSON), ("start", START_JSON), ("ts", S))
# Event logs list what they displayed and what was done; elements can be of any kind.
EVENT_LOG_JSON = T.StructType([*ROUTE_JSON.fields, *(T.StructField(f, T.VariantType()) for f in ("displays", "actions", "page"))])

TABLES = {
    "log_lines": LOG_LINES,
    "topic_records": TOPIC_RECORDS,
    "timed_records": TIMED_RECORDS,
    "read_positions": READ_POSITIONS,
    "dau_docs": DAU_DOCS,
    "movie_docs": MOVIE_DOCS,
    "doc_changes": DOC_CHANGES,
    "report_requests": REPORT_REQUESTS,
    "search_requests": SEARCH_REQUESTS,
    "documents": DOCUMENTS,
    "events": EVENTS,
}
