"""Groups of things that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypulse.session import shared_dir


def members_of_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``head`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Every node starts with the smallest name beside it. In each pass all nodes of one name take the smallest
    name found next to any of them, and then the name that its bearer has by now, so chains
    shrink by half or more. No pass gathers a group in one place: only the smallest names are aggregated.
    """
    shared_dir(links.sparkSession)
    ends = links.where("a != b").select(F.inline(F.expr("array(struct(a AS a, b AS b), struct(b AS a, a AS b))"))).distinct().checkpoint()
    named = ends.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("head")).checkpoint()
    while True:
        beside = ends.join(named.select(F.col("node").alias("b"), F.col("head").alias("near")), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        taken = named.join(beside, "node").groupBy("head").agg(F.min("near").alias("near")).where("near < head").checkpoint()
        if taken.isEmpty():
            return named
        renamed = named.join(taken, "head", "left").select("node", F.coalesce("near", "head").alias("head")).checkpoint()
        bearers = renamed.select(F.col("node").alias("head"), F.col("head").alias("smaller"))
        named = renamed.join(bearers, "head").select("node", F.col("smaller").alias("head")).checkpoint()
