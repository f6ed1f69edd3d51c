"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import stage_lookup
from tillroll.sources.scratch import stage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node id. Component roots are omitted.

    ``raw_edges`` has two columns of numeric node ids. Neighbours are aggregated to their minimum, never collected
    into an adjacency list, and a path graph converges in a number of iterations logarithmic in its length.
    """
    oriented = raw_edges.select(
        F.greatest(*raw_edges.columns).alias("high"),
        F.least(*raw_edges.columns).alias("low"),
    )
    edges = stage(oriented.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        large_star = _with_min_neighbour(edges, "low").select(
            "high", F.coalesce("smallest", "low").alias("low")
        )
        # Small-star: connect each node and its other smaller neighbours to its minimum neighbour.
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        joined = _with_min_neighbour(large_star, "high")
        edges = stage(
            joined.select(
                new_high.alias("high"), F.col("smallest").alias("low")
            ).distinct()
        )
    return edges.toDF("node", "component")


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    min_neighbours = stage_lookup(
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "smallest")
    )
    return edges.join(min_neighbours, endpoint_col, "left")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("degree") > 1)).count() == 0
