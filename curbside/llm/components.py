"""Connected components of a graph held in DataFrames.

Every node starts with its own label.  Each round a node takes the smallest
label among itself and its neighbours, then the label of that label, so labels
jump along chains.  Minima are combined within each task before the shuffle: a
node with very many neighbours costs one row per task.  Each round is
checkpointed to the shared folder; the loop ends when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``links``: rows (a, b).  Returns (node, component) for every node of a
    link; the component is its smallest node.  No links: an empty result."""
    shared_dir(links.sparkSession)
    both = (links.select("a", "b").union(links.select("b", "a"))
                 .distinct().checkpoint())
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.first("a")).alias("component")).checkpoint()
    while True:
        offers = (both.join(labels, both.b == labels.node)
                      .groupBy("a").agg(F.min("component").alias("offer")))
        nearer = (labels.join(offers, labels.node == offers.a)
                        .select("node", F.col("component").alias("before"),
                                F.least("component", "offer").alias("via")))
        hops = labels.select(F.col("node").alias("via"), F.col("component").alias("hop"))
        stepped = (nearer.join(hops, "via")
                         .select("node", "before", F.least("via", "hop").alias("component"))
                         .checkpoint())
        labels = stepped.select("node", "component")
        if stepped.where("component < before").isEmpty():
            return labels
