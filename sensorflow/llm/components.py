"""Connected components of a table of links, by alternating star contraction.

Each round first links every node's larger neighbours to its smallest one, then every node's
smaller neighbours likewise (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
The number of rounds grows with the logarithm of the longest chain.  All aggregates combine on the
map side, and joins leave hot nodes to the engine's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots, the smallest of their component.

    Both columns are long and not null.  Repeated links and links of a node to itself are allowed.
    """
    state, before, turn = _downward(links, "a", "b"), None, 0
    while True:
        name = f"links-{turn}"
        state = tables.keep(_small_star(_large_star(state)) if turn else state, name)
        # A sum of 128-bit decimals cannot overflow, as one of longs could.
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if turn > 1:
            tables.drop(f"links-{turn - 2}")
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, turn = now, turn + 1


def _downward(links: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links with the larger node first."""
    return (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
            .filter("a != b").distinct())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return _downward(both.filter("b > a").join(least, "a").select("b", "low"), "b", "low")


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a"))
                                          .otherwise(F.col("b")).alias("b"), "low")
    return _downward(moved, "b", "low")
