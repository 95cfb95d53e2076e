"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``; direction and repeats don't matter.  Each round
    gives a node the smallest label among its neighbours, then the label of its label,
    so chains shrink by doubling; rounds end when no label changes.  Only joins and
    aggregates run, and each round is written to the shared folder.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("component"))
    labels = saved(labels, "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        step = labels.join(near, labels.node == near.a).select("node", F.col("component").alias("old"), F.least("component", "near").alias("new"))
        step = saved(step, "labels")
        ahead = step.select(F.col("node").alias("at"), F.col("new").alias("ahead"))
        jumped = step.join(ahead, step.new == ahead["at"], "left").select("node", "old", F.least("new", "ahead").alias("component"))
        jumped = saved(jumped, "labels")
        labels = jumped.select("node", "component")
        if jumped.where("component <> old").isEmpty():
            return labels
