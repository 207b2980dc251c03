"""Louvain-style community detection using node moves and community merges (Blondel et al., 2008).

Each iteration first moves all nodes at once, which is fast but can overshoot, and keeps the result
only if modularity improves. Otherwise it applies only changes that affect disjoint communities.
Their gains are additive and include the best single change, so the search always converges to a
local optimum.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.operators.combine import union_all
from curbpulse.storage import ScratchTable, stored


def find_communities(
    links: DataFrame, seeds: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return ``node``, ``degree``, ``community`` (its smallest node ID) and overall ``modularity``.

    ``links`` has ``source``, ``target`` and ``weight``; direction and self-loops are ignored. Nodes
    are initially grouped by ``seed`` (null if missing from ``seeds``), and modularity never drops
    below that baseline. The search stops when no node move or merge gains more than ``tolerance``.
    """
    links = links.filter(F.col("source") != F.col("target"))
    reversed_links = links.withColumns(
        {"source": F.col("target"), "target": F.col("source")}
    )
    edges = stored(
        union_all([links, reversed_links])
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    seeded = nodes.join(seeds, "node", "left").withColumn("seed", F.struct("seed"))
    community_ids = seeded.groupBy("seed").agg(F.min("node").alias("community"))

    assignment = _CommunityAssignment(edges, seeded.join(community_ids, "seed"))
    while next_assignment := assignment.improved(tolerance):
        assignment.discard()
        assignment = next_assignment

    community_ids = assignment.members.groupBy("community").agg(
        F.min("node").alias("name")
    )
    return assignment.members.join(community_ids, "community").select(
        "node",
        "degree",
        F.col("name").alias("community"),
        F.lit(assignment.modularity).alias("modularity"),
    )


class _CommunityAssignment:
    """An assignment of nodes to communities, with the statistics needed to compute modularity gain.

    ``ties`` has one row per node and community that the node is adjacent to or belongs to. It holds
    the edge ``weight`` between them and the total degrees of the node's own and ``other`` community.
    """

    def __init__(self, edges: DataFrame, members: DataFrame) -> None:
        self.edges = edges
        self._tables = member_table, tie_table = ScratchTable(), ScratchTable()
        self.members = members = member_table.store(
            members.select("node", "degree", "community")
        )
        volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
        neighbor_communities = edges.join(
            members, F.col("target") == F.col("node")
        ).select(F.col("source").alias("node"), "community", "weight")
        current_communities = members.select(
            "node", "community", F.lit(0).alias("weight")
        )
        self.ties, metrics = tie_table.store_with(
            union_all([neighbor_communities, current_communities])
            .groupBy("node", F.col("community").alias("other"))
            .agg(F.sum("weight").alias("weight"))
            .join(members.join(volumes, "community"), "node")
            .join(volumes.toDF("other", "other_volume"), "other"),
            total=F.sum("weight"),
            within=F.expr("sum(IF(other = community, weight, 0))"),
            expected=F.expr("sum(IF(other = community, double(degree) * volume, 0))"),
        )
        self.total = total = float(metrics["total"] or 1)
        self.modularity = (metrics["within"] or 0) / total - (
            metrics["expected"] or 0
        ) / total**2

    def improved(self, tolerance: float) -> _CommunityAssignment | None:
        """Return the first candidate whose modularity gain exceeds ``tolerance``, or None."""
        for members in self._proposals(tolerance):
            candidate = _CommunityAssignment(self.edges, members)
            if candidate.modularity > self.modularity + tolerance:
                return candidate
            candidate.discard()
        return None

    def discard(self) -> None:
        for table in self._tables:
            table.clear()

    def _proposals(self, tolerance: float) -> Iterator[DataFrame]:
        moves = self._best_moves()
        if _total_gain(moves) > tolerance:
            yield self._changed(moves, "node")
            yield self._changed(_select_independent_changes(moves), "node")
        merges = _select_independent_changes(self._merges())
        if _total_gain(merges) > tolerance:
            yield self._changed(merges, "community")

    def _best_moves(self) -> DataFrame:
        """Return the best ``other`` community for each node whose move alone raises modularity."""
        is_current = F.col("other") == F.col("community")
        degree = F.col("degree")
        volume_without_node = F.col("other_volume") - F.when(
            is_current, degree
        ).otherwise(0)
        insertion_gain = (
            2
            * (F.col("weight") - degree * (volume_without_node / self.total))
            / self.total
        )
        return (
            self.ties.groupBy("node", "community")
            .agg(
                F.max_by(
                    "other", F.struct(insertion_gain.alias("pull"), "other")
                ).alias("other"),
                (
                    F.max(insertion_gain) - F.max(F.when(is_current, insertion_gain))
                ).alias("gain"),
            )
            .filter(F.col("gain") > 0)
        )

    def _merges(self) -> DataFrame:
        """Return the pairs of adjacent communities whose merge would raise modularity."""
        expected_weight = F.col("volume") * (F.col("other_volume") / self.total)
        return (
            self.ties.filter(F.col("other") < F.col("community"))
            .groupBy("community", "other", "volume", "other_volume")
            .agg((2 * (F.sum("weight") - expected_weight) / self.total).alias("gain"))
            .filter(F.col("gain") > 0)
            .select("community", "other", "gain")
        )

    def _changed(self, changes: DataFrame, join_key: str) -> DataFrame:
        joined = self.members.join(changes.select(join_key, "other"), join_key, "left")
        return joined.withColumn("community", F.coalesce("other", "community"))


def _select_independent_changes(changes: DataFrame) -> DataFrame:
    """Keep only the changes that have the highest gain for both communities they affect."""
    change = F.struct(
        "gain", *(column for column in changes.columns if column != "gain")
    )
    return (
        changes.withColumn("change", change)
        .withColumn("side", F.explode(F.array("community", "other")))
        .groupBy("side")
        .agg(F.max("change").alias("change"))
        .groupBy("change")
        .count()
        .filter(F.col("count") == 2)
        .select("change.*")
    )


def _total_gain(changes: DataFrame) -> float:
    return changes.agg(F.sum("gain")).first()[0] or 0.0
