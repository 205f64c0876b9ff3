"""Intermediate tables that several later steps read.

They go to the shared folder every executor reaches, so a lost executor
costs a re-read and not the work behind the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daypulse.session import run_dir


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once as Parquet under the shared folder and read back.

    Reading a written table also gives the optimizer its true size, so that
    later joins are planned on it.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
