"""daypulse: daily-active-device analytics for app logs on Spark.

The library collects raw JSON app logs (archive and topic routing), parses
start-up logs, keeps each device's first start-up per day in batch or as a
restartable stream, maintains day-partitioned stores with keyed upserts,
reports active devices per day and hour against the previous day, and runs
token/term document searches with sorting, paging and highlighting.

Every job is a DataFrame plan: built-in column functions, aggregates,
joins and windows. Only streaming dedups combine rows in Python first.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
