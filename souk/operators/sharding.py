"""Consistent-hash shard labels for bulk export and data-move planning.

Ring points are the MD5 hex digests of ``{node}:{i}`` for ``i < replicas``.
A key belongs to the owner of the first point strictly greater than
``md5(key)``, wrapping round to the smallest point. MD5 hex digests all have
32 lower-case digits, so comparing them as text equals comparing the 128-bit
numbers.

The ring depends only on the parameters, never on the data: it is built once
as a 256-row table from the first two hex digits of a hash to the ring points
in that range plus the next point after it, and broadcast. Each row then
scans a handful of points, with no shuffle of the data.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICAS = 150


def ring_points(nodes: Sequence[str], replicas: int = REPLICAS) -> list[tuple[str, str]]:
    """Sorted ``(hex digest, node)`` points of the ring."""
    return sorted((hashlib.md5(f"{node}:{i}".encode()).hexdigest(), node)
                  for node in nodes for i in range(replicas))


def ring_table(spark, nodes: Sequence[str], replicas: int = REPLICAS) -> DataFrame:
    """256 rows ``(_prefix, _points)``: ring points whose hash starts with the prefix, then the next point."""
    points = ring_points(nodes, replicas)
    prefixes = [f"{b:02x}" for b in range(256)]
    by_prefix: dict[str, list[tuple[str, str]]] = {p: [] for p in prefixes}
    for h, node in points:
        by_prefix[h[:2]].append((h, node))
    rows = []
    nxt = points[0]
    for p in reversed(prefixes):
        bucket = by_prefix[p]
        rows.append((p, bucket + [nxt]))
        if bucket:
            nxt = bucket[0]
    return spark.createDataFrame(rows, "_prefix string, _points array<struct<h: string, node: string>>")


def assign_shards(df: DataFrame, key: str, nodes: Sequence[str], replicas: int = REPLICAS,
                  name: str = "shard") -> DataFrame:
    """``df`` with the shard of ``key``; ``groupBy(name).count()`` gives the load.

    The ring table has 256 rows whatever the data size, so it is broadcast.
    """
    if not nodes:
        return df.withColumn(name, F.lit(None).cast("string"))
    ring = F.broadcast(ring_table(df.sparkSession, nodes, replicas))
    h = F.md5(F.col(key))
    joined = df.join(ring, F.substring(h, 1, 2) == F.col("_prefix"), "left")
    above = F.filter(F.col("_points"), lambda pt: pt["h"] > h)
    owner = F.coalesce(F.try_element_at(above, F.lit(1))["node"], F.try_element_at(F.col("_points"), F.lit(-1))["node"])
    return joined.withColumn(name, owner).drop("_prefix", "_points")


def shard_moves(df: DataFrame, key: str, before: Sequence[str], after: Sequence[str],
                replicas: int = REPLICAS) -> DataFrame:
    """Rows whose shard differs between two rings."""
    both = assign_shards(assign_shards(df.select(key), key, before, replicas, "from_shard"),
                         key, after, replicas, "to_shard")
    return both.where(~F.col("from_shard").eqNullSafe(F.col("to_shard")))
