"""Connected components of a link table, by alternating star contraction.

Each round points every node's larger neighbours, then its smaller ones, at
the smallest node it knows.  Both are one ``min`` aggregation and one join, so
a node that a third of all links touch is combined before the shuffle.  The
minima are staged, as Spark splits the hot keys of a join only if both of its
sides come straight from a shuffle.  The number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brightlake.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("root"))
    smallest = staged(smallest, "components")
    return (both.where("dst > src").join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("root").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    smallest = staged(links.groupBy("src").agg(F.min("dst").alias("root")), "components")
    moved = links.join(smallest, "src").where("dst > root").select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(smallest.withColumnRenamed("root", "dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(src, dst)`` but the components' smallest nodes.

    ``component`` is the smallest node reachable.  A node without a row here
    is its own component.  Links with a null end and links of a node with
    itself are ignored; an empty table gives an empty result.
    """
    ordered = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"),
                           (F.col("src") != F.col("dst")).alias("real"))
    stars = staged(ordered.where("real").drop("real").distinct(), "components")
    before = None
    while True:
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first()
        if now == before or not now[0]:
            return stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
        before = now
        stars = staged(_small_star(_large_star(stars)), "components")
