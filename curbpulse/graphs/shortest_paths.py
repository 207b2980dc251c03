"""All-pairs shortest paths in a directed graph, doubling the maximum hop count in each iteration.

Every subpath of a shortest path is itself a shortest path. Once all shortest paths of up to ``n``
hops are known, any longer one starts with a known path of exactly ``n`` hops, so only those few
prefixes need to be extended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbpulse.storage import ScratchTable


def shortest_paths(links: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    ``links`` must have one row per pair, with a positive ``cost``. ``n_links`` is the smallest hop
    count among the minimum-cost paths.
    """
    paths = links.filter("source != target").selectExpr(
        "source", "target", "cost", "1 AS n_links"
    )
    checkpoint, max_hops = ScratchTable(), 1
    while True:
        prefixes = paths.filter(F.col("n_links") == max_hops).toDF(
            "origin", "source", "before", "n_before"
        )
        extended = prefixes.join(paths, "source").filter("origin != target")
        paths, metrics = checkpoint.store_with(
            paths.union(
                extended.selectExpr(
                    "origin", "target", "before + cost", "n_before + n_links"
                )
            )
            .groupBy("source", "target", "n_links")
            .agg(F.min("cost").alias("cost"))
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "n_links")).alias("best"))
            .select("source", "target", "best.*"),
            extensible=F.count_if(F.col("n_links") == 2 * max_hops),
        )
        if not metrics["extensible"]:
            return paths
        max_hops *= 2
