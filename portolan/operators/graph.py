"""Connected components of an undirected graph held as DataFrames.

Links are rewritten by alternating two steps until nothing changes. The
large-star step connects every larger neighbour of a node to the smallest
node around it; the small-star step does the same for the smaller neighbours
and the node itself. Both keep the groups as they are and bend long chains
into stars, so the number of rounds grows with the logarithm of the graph's
size, in whatever order node ids run along a chain.

Each step is one aggregate with partial combining and one join, so a node
with very many links is never gathered in one task. The links of each round
are checkpointed to the shared folder; only a count and a checksum per round
reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.session import checkpoint_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: component is the smallest node id linked to the node.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``, read
    in both directions. A node without links is its own component. Links with
    a NULL end are ignored.
    """
    return _label(nodes, settle_links(edges)[0])


def settle_links(edges: DataFrame) -> tuple[DataFrame, int]:
    """Stars ``(src, dst)`` with the smallest node of each group as ``dst``, and the rounds it took."""
    checkpoint_dir(edges.sparkSession)
    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint(eager=True))
    before, rounds = _fingerprint(links), 0
    while before[0]:
        links = _small_star(_large_star(links)).checkpoint(eager=True)
        after, rounds = _fingerprint(links), rounds + 1
        if after == before:
            break
        before = after
    return links, rounds


def _label(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    root = stars.select(F.col("src").alias("_member"), F.col("dst").alias("_root"))
    found = nodes.select("node").distinct()
    return (found.join(root, found["node"] == root["_member"], "left")
            .select("node", F.coalesce("_root", "node").alias("component")))


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free checksum of a set of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    around = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("_low"))
    return (both.where(F.col("dst") > F.col("src")).join(around, "src")
            .select(F.col("dst").alias("src"), F.col("_low").alias("dst")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Here ``dst`` is always the smaller end, so a node's links lead to its smaller neighbours."""
    around = links.groupBy("src").agg(F.min("dst").alias("_low"))
    moved = (links.join(around, "src").where(F.col("dst") != F.col("_low"))
             .select(F.col("dst").alias("src"), F.col("_low").alias("dst")))
    return around.select("src", F.col("_low").alias("dst")).unionByName(moved).distinct()
