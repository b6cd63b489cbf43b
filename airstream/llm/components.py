"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstream.session import written


def components(links: DataFrame) -> DataFrame:
    """Every node of ``links (a, b)`` with the smallest node it is connected to, as (node, label).

    Each round a node takes the smallest label among its own and its
    neighbours', and then the label of that label, so long chains shorten by
    half or more a round.  Labels are tables in the shared folder; only the
    number of changed labels reaches the driver.  No links give no rows.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = written(both.distinct(), "links")
    labels = written(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                     .select("node", F.least("node", "b").alias("label"), F.lit(True).alias("changed")), "labels")
    while labels.where("changed").limit(1).count():
        nearby = (links.join(labels.select(F.col("node").alias("b"), "label"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        stepped = labels.join(nearby, "node").select("node", "label", F.least("label", "near").alias("next"))
        onward = labels.select(F.col("node").alias("next"), F.col("label").alias("onward"))
        labels = written(stepped.join(onward, "next")
                         .select("node", F.least("next", "onward").alias("new"), "label")
                         .select("node", F.col("new").alias("label"), (F.col("new") != F.col("label")).alias("changed")),
                         "labels")
    return labels.select("node", "label")
