"""Connected components of nodes linked by edges or shared attributes.

Every node holds the label of a node in its component, at first its own. Each
round a node takes the smallest label among its neighbours, passes it to the
node its old label names, and then takes that label's label. Labels thus merge
whole trees at a time and rounds grow with the logarithm of the longest chain.
Rounds are joins and aggregates, checkpointed to the shared folder; the loop
ends when a round changes nothing. A component is named by its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import shared_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """Columns ``node, label`` for the nodes of undirected ``(src, dst)`` edges.

    Edges may repeat or be self-loops; edges with a null end link nothing.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("src", "dst").dropna()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    labels = both.select(F.col("src").alias("node"), F.col("src").alias("label")).distinct()
    while True:
        offers = (both.join(labels, F.col("dst") == F.col("node"))
                  .groupBy("src").agg(F.min("label").alias("offer")))
        seen = (labels.join(offers, F.col("node") == F.col("src"))
                .select("node", F.col("label").alias("old"), F.least("label", "offer").alias("low")))
        passed_on = seen.where("low < old").select(F.col("old").alias("node"), "low")
        taken = (seen.unionByName(passed_on, allowMissingColumns=True)
                 .groupBy("node").agg(F.max("old").alias("old"), F.min("low").alias("low")))
        parents = taken.select(F.col("node").alias("parent"), F.col("low").alias("label"))
        labels = taken.join(parents, F.col("low") == F.col("parent")).select("node", "old", "label").checkpoint()
        settled = labels.where("label <> old").isEmpty()
        labels = labels.select("node", "label")
        if settled:
            return labels


def connected_components(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Components of ``(node, via)`` rows: nodes that share a ``via`` are linked.

    Each ``via`` group becomes a star towards its smallest node, one edge per
    member instead of all pairs. Columns: node, component, size.
    """
    centers = pairs.groupBy("via").agg(F.min("node").alias("center"))
    labels = component_labels(pairs.join(centers, "via").select(F.col("node").alias("src"), F.col("center").alias("dst")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")
