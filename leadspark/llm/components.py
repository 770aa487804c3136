"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node``, ``root``: the smallest node reachable from every node in ``pairs``.

    ``pairs`` has two columns of one comparable type; nodes without a pair are not
    returned. Alternates two steps until nothing changes: every node passes its smallest
    neighbour to its larger ones, then to its smaller ones. Both need only a minimum per
    node and a join, so a node with very many neighbours is never gathered in one place.
    """
    a, b = pairs.columns
    edges = cut_lineage(
        pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    )
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        up = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = up.filter("u <> v").distinct()
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(down.union(low).distinct())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
