"""Connected components by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.common import staged


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; ``links`` has two long columns, the root is the smallest node.

    Each round is stored, so neither lineage nor lost work piles up. The rounds
    grow with the logarithm of a component's width.
    """
    edges = staged(links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    print_of = lambda rows: rows.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
    before = print_of(edges)
    while before[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        after = print_of(edges)
        if after == before:
            break
        before = after
    return edges.toDF("node", "root")
