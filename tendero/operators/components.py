"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node that has a smaller one in its component, the smallest.

    `links` has two columns of the same type; returns `node` and `root`. Rounds
    of the two star operations hang neighbours below the smallest node that
    each node sees, until every component is a star. Each is a minimum by key
    and a join back from a stored table, so that the links of a node with very
    many can be split over tasks.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    while True:
        edges = stored(edges, "links")
        parents = edges.select(F.col("root").alias("node")).distinct()
        settled = (edges.groupBy("node").count().where("count > 1").isEmpty()
                   and edges.join(parents, "node", "left_semi").isEmpty())
        if settled:
            return edges
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "least")
        raised = (both.where("other > node").join(least, "node")
                  .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        raised = stored(raised, "raised")
        lowest = stored(raised.groupBy("node").agg(F.min("root").alias("least")), "lowest")
        met = raised.join(lowest, "node")
        edges = (met.select("node", F.col("least").alias("root"))
                 .union(met.select("root", "least"))
                 .where("node != root").distinct())
