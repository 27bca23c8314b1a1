"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.common import stored


def connect(links: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); linked nodes share their root.

    Each round merges every node into its smallest neighbour and keeps only the links
    between merged nodes. Name nodes by digests: then few rounds are needed, while a chain
    whose names rise from end to end loses only one node a round. ``labels`` are earlier results
    to extend: their roots are merged as the new links say. Links to oneself are ignored.
    """
    if labels is not None:
        roots = labels.withColumnRenamed("root", "found")
        for end in ("a", "b"):
            links = (links.join(roots, links[end] == roots["node"], "left")
                     .withColumn(end, F.coalesce("found", end)).select("a", "b"))
    links = stored(links.where("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        merged = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                        .select("node", F.least("node", "least").alias("root")), "merged-nodes")
        into = merged.select(F.col("node").alias("old"), F.col("root").alias("new"))
        if labels is None:
            labels = merged
        else:
            known = (labels.join(into, labels["root"] == into["old"], "left")
                     .select("node", F.coalesce("new", "root").alias("root")))
            labels = known.unionByName(merged.join(labels, "node", "left_anti"))
        for end in ("a", "b"):
            links = links.join(into, links[end] == into["old"]).withColumn(end, F.col("new")).select("a", "b")
        links = stored(links.where("a <> b").distinct(), "links")
        labels = stored(labels, "component-labels")
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
