"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebook.session import reliable_checkpoint


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for all nodes of the edges (``a``, ``b``).

    In every round each node takes the smallest label around it and then the
    label of that label, so long chains shorten by more than half.
    """
    both = reliable_checkpoint(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component"))
    labels = reliable_checkpoint(labels)
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels["node"] == around["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        new = reliable_checkpoint(lower.join(jump, "component", "left").select("node", "old", F.least("component", "further").alias("component")))
        labels = new.select("node", "component")
        if new.filter("component != old").isEmpty():
            return labels
