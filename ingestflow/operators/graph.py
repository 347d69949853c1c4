"""Connected components of an undirected graph, as repeated DataFrame joins and aggregates.

Each round applies two star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
The large-star step links every larger neighbour of a node to the smallest node it knows; the small-star
step does the same with the smaller neighbours. Neither step joins or separates components, and the edges
end as one star per component around its smallest node. The number of rounds grows with the logarithm of
the graph's size, also for long chains, and there is no limit on rounds.

Every round is written to the shared folder, so the lineage stays short and a lost executor repeats one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.session import land


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another; ``component`` is the smallest node.

    ``edges`` may be given in one direction only and may repeat; edges with a NULL end or from a node to
    itself are ignored. Build edges as stars (each member linked to one representative) rather than all
    pairs, so a group of n members costs n edges, not n squared.
    """
    ends = F.col(src), F.col(dst)
    stars = land(edges.select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b"))
                 .filter(ends[0].isNotNull() & ends[1].isNotNull() & (ends[0] != ends[1])).distinct(), "components")
    print_of = [F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))]
    before = None
    while (now := stars.agg(*print_of).first()) != before and now[0]:
        before = now
        stars = land(_small_star(_large_star(stars)), "components")
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
