"""Connected components of large graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tenantline.llm import tables


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node in a link.

    ``links`` has ``a`` and ``b`` of any type that can be ordered.  Every round
    each node takes the smallest label among its neighbours and then that
    label's own label, so that labels travel in leaps; rounds end when none
    changes.  Labels are written to the checkpoint folder each round, and changes
    are counted while they are written.
    """
    both = tables.written(
        links.select("a", "b").union(links.select("b", "a")).where(F.col("a") != F.col("b")).distinct())
    labels = tables.written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component")))
    while True:
        told = both.join(labels, F.col("a") == F.col("node")).select(F.col("b").alias("node"), "component")
        heard = labels.select("node", "component", F.col("component").alias("old")) \
            .unionByName(told, allowMissingColumns=True) \
            .groupBy("node").agg(F.min("component").alias("component"), F.max("old").alias("old"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        changes = Observation()
        labels = tables.written(
            heard.join(jump, F.col("component") == F.col("via"))
            .select("node", F.least("component", "further").alias("component"), "old")
            .observe(changes, F.count_if(F.col("component") != F.col("old")).alias("n"))
            .select("node", "component"))
        if not changes.get["n"]:
            return labels
