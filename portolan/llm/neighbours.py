"""Approximate nearest neighbours over a graph built by neighbour descent.

Vectors that are equal share one node. Each node starts with its nearest nodes
in a random share of all nodes and in a few random partitions of the space. Then every node introduces its
neighbours, in both directions, to each other, and each keeps the nearest it
has met, until few links change. Queries walk the finished graph: all nodes of
a bounded list of nearest ones are expanded until none of them is new.

Graph and walk use 8-bit vectors, each with its own scale. The distances that
are returned come from the original vectors in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portolan.llm.common import map_batches, type_of
from portolan.operators.relational import broadcast_if_bounded
from portolan.sources.files import written

#: Neighbours a node keeps, and as many of those that name it are introduced with them.
DEGREE = 24
#: Random partitions that links start from, and the most vectors compared in one part.
PARTITIONS, PART_ROWS = 3, 2048
#: Building ends when a round changes at most this share of the links, or after so many rounds.
SETTLED, ROUNDS = 0.05, 10
#: Nearest nodes a query keeps while it walks the graph.
BEAM = 250
_CENTRES = 512


def sound_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """``(row, vec_id, vector, query)`` of the vectors that take part, with a number for each row.

    NULL, empty and all-zero vectors, those with a NULL or non-finite
    component and those of another length than most take no part.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.exists(value, lambda x: x != 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = written(vectors.where(sound).select(F.monotonically_increasing_id().alias("row"), "vec_id", value.alias("vector"),
                                               F.coalesce(is_query, F.lit(False)).alias("query")), "vectors")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (sizes["size"] if sizes else 0))


def distinct_nodes(rows: DataFrame, members: int) -> DataFrame:
    """``(node, vector, members, query)``: one node for equal vectors, with their first ``members`` ids.

    The first ids are cut in each task before the shuffle, so a vector with very many copies stays small.
    """
    place = F.row_number().over(Window.partitionBy("vector").orderBy(F.col("vec_id").asc_nulls_last(), "row"))
    first = rows.withColumn("place", place).where(F.col("place") <= members).groupBy("vector").agg(
        F.min_by("row", "place").alias("node"), F.sort_array(F.collect_list(F.struct("place", "vec_id", "row"))).alias("members"))
    asked = rows.where("query").select("vector").distinct().withColumn("query", F.lit(True))
    return first.join(asked, "vector", "left").withColumn("query", F.coalesce("query", F.lit(False)))


def _floats(code: pa.Array, scale: pa.Array) -> np.ndarray:
    """8-bit vectors with their scales as a matrix."""
    whole = np.frombuffer(b"".join(code.to_pylist()), np.int8).reshape(len(code), -1)
    return whole.astype(np.float32) * scale.to_numpy().astype(np.float32)[:, None]


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``, also for stacks of matrices."""
    return np.square(a).sum(-1)[..., :, None] + np.square(b).sum(-1)[..., None, :] - 2 * a @ np.swapaxes(b, -1, -2)


def encode(nodes: DataFrame, partitions: int = PARTITIONS, part_rows: int = PART_ROWS) -> DataFrame:
    """``(node, code, scale, parts)``: 8-bit vectors, and the part they fall in for each random partition of the space.

    The first partition has one part for all nodes. Split at random, it gives every node as many links as it can keep.
    """
    size, count = nodes.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
    middle = nodes.select(F.posexplode("vector")).groupBy("pos").agg(F.avg("col")).orderBy("pos").collect()  # one row per dimension
    centre = np.array([row[1] for row in middle])
    bits = max(int(np.ceil(np.log2(max(count, 1) / part_rows))) + 1, 1)
    planes = np.random.default_rng(3).normal(size=(partitions, size or 0, bits))

    def make():
        def work(batch: pa.RecordBatch) -> list:
            x = pc.list_flatten(batch["vector"]).to_numpy().reshape(batch.num_rows, -1)
            scale = np.abs(x).max(axis=1) / 127
            code = np.rint(x / np.maximum(scale, 1e-300)[:, None]).astype(np.int8)
            parts = np.stack([np.zeros(len(x), np.int64), *(((x - centre) @ p > 0) @ (1 << np.arange(bits)) for p in planes)], axis=1)
            return [batch["node"], [c.tobytes() for c in code], pa.array(scale), list(parts)]
        return work

    return written(map_batches(nodes.select("node", "vector"), "node bigint, code binary, scale double, parts array<bigint>", make), "codes")


def closest(links: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest different ``dst`` of every ``src``; a link that was known before is not ``fresh``."""
    place = F.row_number().over(Window.partitionBy("src").orderBy("far", "dst"))
    return (links.repartition("src").groupBy("src", "dst").agg(F.min("far").alias("far"), F.min("fresh").alias("fresh"))
            .withColumn("place", place).where(F.col("place") <= count).drop("place"))


def _first_links(codes: DataFrame, degree: int, part_rows: int) -> DataFrame:
    """Links to the nearest nodes within the parts of each partition; larger parts are split at random."""
    spread = codes.select("node", "code", "scale", F.posexplode("parts").alias("partition", "part"))
    sizes = spread.groupBy("partition", "part").agg(F.ceil(F.count(F.lit(1)) / F.lit(part_rows)).alias("pieces"))
    dealt = spread.join(sizes, ["partition", "part"]).withColumn("piece", F.pmod(F.xxhash64("node"), F.col("pieces")))

    def nearest(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, x = table["node"].to_numpy(), _floats(table["code"], table["scale"])
        kept, found = min(degree, len(node) - 1), []
        for at in range(0, len(node) if kept else 0, 256):
            far = _squares(x[at:at + 256], x)
            far[np.arange(len(far)), at + np.arange(len(far))] = np.inf
            dst = np.argpartition(far, kept - 1, axis=1)[:, :kept]
            found.append((np.repeat(node[at:at + 256], kept), node[dst.ravel()], np.take_along_axis(far, dst, 1).ravel()))
        src, dst, far = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        return pa.table({"src": src, "dst": dst, "far": far.astype(np.float32), "fresh": np.ones(len(src), bool)})

    return dealt.groupBy("partition", "part", "piece").applyInArrow(nearest, "src bigint, dst bigint, far float, fresh boolean")


def _introduce(table: pa.Table, degree: int) -> pa.Table:
    """For the members around each centre, the nearest other members they have not met."""
    table = table.sort_by([("centre", "ascending"), ("member", "ascending")]).combine_chunks()
    centre, member = table["centre"].to_numpy(), table["member"].to_numpy()
    x, fresh, worst = _floats(table["code"], table["scale"]), table["fresh"].to_numpy(), table["worst"].to_numpy()
    start = np.flatnonzero(np.r_[True, centre[1:] != centre[:-1]])
    sizes = np.diff(np.r_[start, len(centre)])
    rows, found = np.arange(sizes.max()), []
    for at in range(0, len(start), 64):
        place = start[at:at + 64, None] + np.minimum(rows, sizes[at:at + 64, None] - 1)
        there = rows < sizes[at:at + 64, None]
        far = _squares(x[place], x[place])
        meet = (there[:, :, None] & there[:, None, :] & (fresh[place][:, :, None] | fresh[place][:, None, :])
                & (member[place][:, :, None] != member[place][:, None, :]) & (far < worst[place][:, :, None]))
        far[~meet] = np.inf
        kept = min(degree // 2, far.shape[2])
        near = np.argpartition(far, kept - 1, axis=2)[:, :, :kept]
        distance = np.take_along_axis(far, near, 2)
        group, i, j = np.nonzero(distance < np.inf)
        found.append((member[place[group, i]], member[place[group, near[group, i, j]]], distance[group, i, j]))
    src, dst, far = (np.concatenate(c) for c in zip(*found))
    return pa.table({"src": src, "dst": dst, "far": far.astype(np.float32), "fresh": np.ones(len(src), bool)})


def _both_ways(links: DataFrame, degree: int, seed: int) -> DataFrame:
    """``(centre, member, fresh)``: the neighbours of each node, and up to ``degree`` of the nodes that name it, drawn anew by ``seed``."""
    turn = F.row_number().over(Window.partitionBy("dst").orderBy(F.xxhash64("src", F.lit(seed))))
    named = links.withColumn("turn", turn).where(F.col("turn") <= degree)
    return links.select(F.col("src").alias("centre"), F.col("dst").alias("member"), "fresh").unionByName(
        named.select(F.col("dst").alias("centre"), F.col("src").alias("member"), "fresh")).groupBy("centre", "member").agg(
        F.max("fresh").alias("fresh"))


def neighbour_graph(codes: DataFrame, degree: int = DEGREE, part_rows: int = PART_ROWS, rounds: int = ROUNDS,
                    settled: float = SETTLED) -> DataFrame:
    """``(src, dst, far, fresh)``: for each node, links to about its ``degree`` nearest nodes."""
    links = written(closest(_first_links(codes, degree, part_rows), degree), "links")
    count = codes.count()
    for seed in range(rounds):
        worst = links.groupBy("src").agg(F.when(F.count(F.lit(1)) == degree, F.max("far")).alias("worst"))
        known = codes.select(F.col("node").alias("member"), "code", "scale").join(worst.withColumnRenamed("src", "member"), "member", "left").withColumn(
            "worst", F.coalesce("worst", F.lit(float("inf"))))
        around = _both_ways(links, degree, seed).join(known, "member").withColumn(
            "share", F.pmod(F.xxhash64("centre"), F.lit(max(count // _CENTRES, 1))))
        met = around.groupBy("share").applyInArrow(lambda t: _introduce(t, degree), "src bigint, dst bigint, far float, fresh boolean")
        links = written(closest(links.withColumn("fresh", F.lit(False)).unionByName(met), degree), "links")
        if links.where("fresh").count() <= settled * degree * count:
            break
    return links


def walk(links: DataFrame, codes: DataFrame, queries: DataFrame, degree: int = DEGREE, beam: int = BEAM) -> DataFrame:
    """``(query, node, far)``: the up to ``beam`` nearest nodes that each query node finds on the graph, itself included."""
    around = _both_ways(links, degree, -1).join(codes.select(F.col("node").alias("member"), "code", "scale"), "member")
    graph = written(around.groupBy("centre").agg(F.collect_list(F.struct("member", "code", "scale")).alias("near")), "graph")
    asked = codes.join(queries.select("node"), "node").select(F.col("node").alias("query"), F.col("code").alias("own"), F.col("scale").alias("own_scale"))
    found = written(asked.select("query", F.col("query").alias("node"), F.lit(0.0).cast("float").alias("far"), F.lit(False).alias("done")), "walk")

    def make():
        def work(batch: pa.RecordBatch) -> list:
            near, row = pc.list_flatten(batch["near"]), pc.list_parent_indices(batch["near"]).to_numpy()
            own, other = _floats(batch["own"], batch["own_scale"]), _floats(near.field("code"), near.field("scale"))
            far = np.square(own[row] - other).sum(axis=1)
            better = np.flatnonzero(far < batch["worst"].to_numpy()[row])
            return [batch["query"].take(pa.array(row[better])), near.field("member").take(pa.array(better)), pa.array(far[better])]
        return work

    place = F.row_number().over(Window.partitionBy("query").orderBy("far", "node"))
    while not (front := found.where("not done")).isEmpty():
        worst = found.groupBy("query").agg(F.when(F.count(F.lit(1)) == beam, F.max("far")).alias("worst"))
        steps = broadcast_if_bounded(written(front.select("query", "node").join(asked, "query").join(worst, "query").withColumn(
            "worst", F.coalesce("worst", F.lit(float("inf")))), "steps"))
        met = map_batches(graph.join(steps, graph["centre"] == steps["node"]).select("query", "own", "own_scale", "worst", "near"),
                          "query bigint, node bigint, far float", make)
        found = written(
            found.withColumn("done", F.lit(True)).unionByName(met.withColumn("done", F.lit(False))).repartition("query")
            .groupBy("query", "node").agg(F.min("far").alias("far"), F.max("done").alias("done"))
            .withColumn("place", place).where(F.col("place") <= beam).drop("place"), "walk")
    return found.drop("done")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, degree: int = DEGREE, beam: int = BEAM,
                       part_rows: int = PART_ROWS) -> DataFrame:
    """The ``count`` nearest rows found for every query row among all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the query
    rows. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. A query
    gets fewer rows only where there are fewer candidates. Vectors that
    ``sound_vectors`` leaves out are neither queries nor candidates. Rows that
    share an id, or have none, count one by one.
    """
    rows = sound_vectors(vectors, is_query)
    nodes = written(distinct_nodes(rows, count + 1), "nodes")
    kind = type_of(vectors, "vec_id")
    if nodes.isEmpty():
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    codes = encode(nodes, part_rows=part_rows)
    found = walk(neighbour_graph(codes, degree, part_rows), codes, nodes.where("query"), degree, beam)
    # Rounded vectors may swap near ties, so twice as many nodes are measured again.
    place = F.row_number().over(Window.partitionBy("query").orderBy("far", "node"))
    likely = found.withColumn("place", place).where(F.col("place") <= 2 * (count + 1)).select(F.col("query").alias("asked"), "node")
    own = nodes.select(F.col("node").alias("asked"), F.col("vector").alias("own"))
    gap = F.zip_with("own", "vector", lambda a, b: (a - b) * (a - b))
    measured = likely.join(own, "asked").join(nodes.select("node", "vector", "members"), "node").select(
        "asked", F.sqrt(F.aggregate(gap, F.lit(0.0), lambda a, b: a + b)).alias("score"), F.explode("members").alias("member"))
    nearest = F.slice(F.sort_array(F.collect_list(F.struct("score", F.col("member.vec_id").isNull().alias("no_id"), F.col("member.vec_id").alias("vec_id"), F.col("member.row").alias("row")))), 1, count + 1)
    answers = written(measured.groupBy("asked").agg(nearest.alias("near")).join(own, "asked").select("own", "near"), "answers")
    asked = rows.where("query").select("row", F.col("vec_id").alias("query_id"), "vector")
    others = F.slice(F.filter("near", lambda n: n["row"] != F.col("asked_row")), 1, count)
    return (asked.withColumnRenamed("row", "asked_row").join(answers, F.col("vector") == F.col("own"))
            .select("query_id", F.posexplode(others).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score"))
