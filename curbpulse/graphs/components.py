"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and no step increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.combine import join_skewed
from curbpulse.storage import ScratchTable


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (smallest) node.

    ``links`` has ``source`` and ``target``. Direction, duplicates, self-loops and nulls are ignored.
    """
    edges = links.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    checkpoint = ScratchTable()
    while True:
        edges = checkpoint.store(_small_star(_large_star(edges.select("high", "low"))))
        if edges.filter("moved").isEmpty():
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    return join_skewed(edges, min_neighbors, "low", "left").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to its minimum neighbor."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    needs_relink = F.col("low") != F.col("smallest")
    return (
        join_skewed(edges, min_neighbors, "high")
        .select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("smallest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )
