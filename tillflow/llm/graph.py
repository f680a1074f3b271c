"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.settings import run_folder
from tillflow.sources.sinks import publish


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node of ``links`` (a, b): node, component.

    Large and small stars alternate: every node links its larger neighbours, then its
    smaller ones, to the smallest node that it knows, until nothing changes. Hubs are
    only ever reduced to their minimum, so one huge component is no single group. Each
    step is written to shared storage. Nodes without a link to another don't appear.
    """
    folder = run_folder(links.sparkSession, "components")
    downward = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, seen, step = publish(downward, f"{folder}/0"), None, 0
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen or not now[0]:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        seen, step = now, step + 1
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = publish(small.union(lowest).distinct(), f"{folder}/{step}")
