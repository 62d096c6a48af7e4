"""Approximate nearest neighbours by NN-descent and greedy graph search.

The graph starts from random projection trees. Then each round introduces the
neighbours of every vector to each other, since a neighbour's neighbour is
likely a neighbour, and keeps the closest. A query enters the graph at its own
place and walks along it towards closer vectors. Equal vectors are one node, so
a vector copied into a third of all rows costs as much as any other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.common import staged

#: Neighbours kept for each vector, and vectors compared with each other at a time.
DEGREE, MEET = 24, 64
#: Projection trees the graph starts from, and rounds of introductions.
TREES, ROUNDS = 4, 4
#: Candidates a query keeps while it walks, and steps of the walk.
BEAM, STEPS = 384, 4

_EDGE = "node long, other long, distance float"


def _vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<f4").reshape(len(column), -1)


def _closest(node: np.ndarray, other: np.ndarray, distance: np.ndarray, degree: int) -> pa.RecordBatch:
    """Each node's closest others, without repeats."""
    order = np.lexsort((other, node))
    node, other, distance = node[order], other[order], distance[order]
    fresh = np.r_[True, (node[1:] != node[:-1]) | (other[1:] != other[:-1])][:len(node)]
    node, other, distance = node[fresh], other[fresh], distance[fresh]
    order = np.lexsort((distance, node))
    node, other, distance = node[order], other[order], distance[order]
    kept = np.arange(len(node)) - np.searchsorted(node, node) < degree
    return pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(other[kept]), pa.array(distance[kept])],
                                      ["node", "other", "distance"])


def _distances(points: np.ndarray) -> np.ndarray:
    squares = (points * points).sum(axis=1)
    apart = squares[:, None] + squares[None, :] - 2 * (points @ points.T)
    np.fill_diagonal(apart, np.inf)
    return np.maximum(apart, 0)


def _leaves(points: np.ndarray, rows: np.ndarray, rng: np.random.Generator):
    """Split by random directions at the median until at most MEET rows are left."""
    open_ = [rows]
    while open_:
        part = open_.pop()
        if len(part) <= MEET:
            yield part
        else:
            side = points[part] @ rng.standard_normal(points.shape[1]).astype(np.float32)
            order = np.argsort(side, kind="stable")
            open_ += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]


def _meet(groups, ids: np.ndarray, points: np.ndarray, degree: int) -> pa.RecordBatch:
    """Compare all members of each group; everyone's closest."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    for rows in groups:
        if len(rows) > 1:
            apart = _distances(points[rows])
            best = min(degree, len(rows) - 1)
            near = np.argpartition(apart, best - 1, axis=1)[:, :best]
            found.append((np.repeat(ids[rows], best), ids[rows][near].ravel(), np.take_along_axis(apart, near, 1).ravel()))
    return _closest(*(np.concatenate(column) for column in zip(*found)), degree)


def _first_graph(nodes: DataFrame, tree: int) -> DataFrame:
    """Neighbours within the leaves of one projection tree, whose top levels are a range partitioning."""
    def project(batches):
        for batch in batches:
            points = _vectors(batch.column("vector"))
            direction = np.random.default_rng(tree).standard_normal(points.shape[1]) if len(points) else []
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("vector"),
                                              pa.array(points @ direction, pa.float64())], ["node", "vector", "side"])

    def split(batches):
        held = [b for b in batches if len(b)]
        if held:
            table = pa.Table.from_batches(held)
            points = _vectors(table.column("vector"))
            leaves = _leaves(points, np.arange(len(points)), np.random.default_rng(tree))
            yield _meet(leaves, table.column("node").to_numpy(), points, DEGREE)

    return (nodes.select("node", "vector").mapInArrow(project, "node long, vector binary, side double")
            .repartitionByRange("side").mapInArrow(split, _EDGE))


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """The closest ``degree`` others of each node."""
    ranked = Window.partitionBy("node").orderBy("distance", "other")
    return (edges.groupBy("node", "other").agg(F.min("distance").alias("distance"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= degree).drop("rank"))


def _introduce(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Let the neighbours of every node, in both directions, meet each other and the node itself.

    A node that very many others name holds several meetings, so no task grows
    with its fame and none of them is left out.
    """
    both = graph.select("node", F.col("other").alias("host")).union(graph.select("other", "node").toDF("node", "host")).distinct()
    guests = both.union(nodes.select("node", F.col("node").alias("host"))).join(nodes.select("node", "vector"), "node")

    def meet(batches):
        rest: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            hosts = table.column("host").to_numpy()
            whole = int(np.searchsorted(hosts, hosts[-1])) if len(hosts) else 0
            rest = table.slice(whole)
            if whole:
                yield meeting(table.slice(0, whole))
        if rest is not None and len(rest):
            yield meeting(rest)

    def meeting(table: pa.Table) -> pa.RecordBatch:
        hosts = table.column("host").to_numpy()
        borders = np.flatnonzero(np.diff(hosts)) + 1
        groups = (part for rows in np.split(np.arange(len(hosts)), borders)
                  for part in np.array_split(rows, -(-len(rows) // MEET)))
        return _meet(groups, table.column("node").to_numpy(), _vectors(table.column("vector")), DEGREE)

    return guests.repartition("host").sortWithinPartitions("host", F.xxhash64("node")).mapInArrow(meet, _EDGE)


def build_graph(nodes: DataFrame, trees: int = TREES, rounds: int = ROUNDS) -> DataFrame:
    """(node, other, distance): the DEGREE nearest found of every node; distances are squared and rounded."""
    start = _first_graph(nodes, 0)
    for tree in range(1, trees):
        start = start.union(_first_graph(nodes, tree))
    graph = staged(_best(start, DEGREE), "neighbours")
    for _ in range(rounds):
        graph = staged(_best(graph.union(_introduce(graph, nodes)), DEGREE), "neighbours")
    return graph


def euclidean(one: Column | str, other: Column | str) -> Column:
    """Distance of two arrays in double precision."""
    square = lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))
    return F.sqrt(F.aggregate(F.zip_with(one, other, square), F.lit(0.0), lambda total, x: total + x))


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows found for every query: query_id, rank, vec_id, score.

    ``rows`` has vec_id and embedding; other columns are ignored. A query's
    candidates are all rows but its own; ``score`` is the Euclidean distance and
    ties go to the smaller vec_id. Vectors that are null, zero, or hold a null or
    non-finite value take no part, nor do rows without an id; rows that repeat
    an id and vector count once. With too few rows a query gets all there are.
    """
    real = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    good = F.col("embedding").isNotNull() & F.forall("embedding", real) & F.exists("embedding", lambda x: x != 0)
    valid = rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & good)
    # Of equal vectors no query can return more than the k smallest ids besides its own.
    copy = Window.partitionBy("embedding").orderBy("vec_id")
    copies = valid.distinct().withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= k + 1)

    def pack(batches):
        for batch in batches:
            packed = [np.array(v, dtype="<f4").tobytes() for v in batch.column("embedding").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packed, pa.binary())], [*batch.schema.names, "vector"])

    kind = rows.schema["embedding"].dataType.simpleString()
    nodes = staged(copies.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("copies"))
                   .select("node", "copies", "embedding")
                   .mapInArrow(pack, f"node long, copies array<bigint>, embedding {kind}, vector binary"), "vectors")
    graph = build_graph(nodes)
    paths = staged(graph.select("node", "other").union(graph.select("other", "node")).distinct(), "paths")

    queries = staged(valid.where(is_query).distinct().withColumnRenamed("vec_id", "query_id")
                     .join(nodes.select("embedding", "node"), "embedding").withColumnRenamed("embedding", "aim"), "queries")
    places = nodes.select("node", "embedding")
    # Queries with one vector walk together: the walk knows only their node.
    aims = queries.groupBy("node").agg(F.first("aim").alias("aim")).withColumnRenamed("node", "start")
    ranked = Window.partitionBy("start").orderBy("distance", "node")
    seen = staged(aims.select("start", F.col("start").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("done")), "walk")
    for _ in range(STEPS):
        known = seen.select("start", "node")
        ahead = (seen.where("not done").select("start", "node").join(paths, "node").select("start", F.col("other").alias("node"))
                 .distinct().join(known, ["start", "node"], "left_anti"))
        reached = (ahead.join(places, "node").join(aims, "start")
                   .select("start", "node", euclidean("embedding", "aim").alias("distance"), F.lit(False).alias("done")))
        seen = staged(seen.withColumn("done", F.lit(True)).union(reached)
                      .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= BEAM).drop("rank"), "walk")
    found = (seen.join(nodes.select("node", F.explode("copies").alias("vec_id")), "node")
             .select("start", "vec_id", "distance"))
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return (queries.select("query_id", F.col("node").alias("start")).join(found, "start").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("distance").alias("score")))
