"""Connected components of links between rows, in a number of passes that grows with their logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """Give every row that has links the smallest row it is linked to, directly or not.

    ``links`` has the columns a and b. Returns node and root. Each pass first
    ties a node's larger neighbours to its smallest one, then its smaller
    neighbours and itself to the smallest, until every node hangs on its root.
    Each pass is stored in the shared folder; nothing is gathered at one node
    beyond sums and minima.
    """
    links = store(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                  .distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least")).select(
            F.col("high").alias("node"), F.least("high", "least").alias("least"))
        large = (both.where("low > high").join(least, F.col("high") == F.col("node"))
                 .select(F.col("low").alias("high"), F.col("least").alias("low")).distinct())
        large = store(large, "links")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least.withColumnRenamed("high", "node"), F.col("high") == F.col("node"))
        small = store(small.select(F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
                                   .alias("high"), F.col("least").alias("low"))
                      .where("high != low").distinct(), "links")
        links = small
        inner = links.select(F.col("low").alias("high")).join(links.select("high"), "high", "left_semi")
        if inner.isEmpty() and links.groupBy("high").count().where("count > 1").isEmpty():
            roots = links.select(F.col("high").alias("node"), F.col("low").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
