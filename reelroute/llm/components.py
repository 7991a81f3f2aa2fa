"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelroute.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node, as rows (node, component).

    ``links`` has the columns a and b; direction, repeats and self-links don't matter. Each pass
    gives a node the smallest label among its own and its neighbours', then the label of that
    label, which halves the way left to go along chains. Minima are combined before the shuffle,
    so a node with very many links is no single task's work. Each pass is written to the shared
    checkpoint folder, and only the count of changed labels reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(both.filter("a is not null and b is not null").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        offers = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component")
        near = offers.union(labels).groupBy("node").agg(F.min("component").alias("label"))
        far = labels.select(F.col("node").alias("label"), F.col("component").alias("beyond"))
        old = labels.withColumnRenamed("component", "old")
        jumped = near.join(far, "label").join(old, "node")
        labels = stored(
            jumped.select("node", F.least("label", "beyond").alias("component"), (F.least("label", "beyond") != F.col("old")).alias("changed")),
            "labels",
        )
        if labels.filter("changed").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
