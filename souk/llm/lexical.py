"""Ranked lexical search by a dual tree: the best documents for each of a set of items.

A document's vector holds what each term adds to its score, an item's vector how
often it asks for the term. Both sides form hierarchies whose nodes hold the
largest value of every coordinate below them, so the product of two nodes
bounds the score of each pair below. A pair of nodes whose bound does not reach
the weakest kth score among its items is left out with all that lies below it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Letters and digits in lower case; all other ASCII characters part terms, what is not ASCII belongs to them.
_TERMS = bytes(ord(chr(c).lower()) if chr(c).isalnum() or c > 127 else 32 for c in range(128)) + bytes(range(128, 256))
#: Items answered in one pass over the documents; further ones take further passes.
ITEMS = 4096
#: Values in a worker's table of documents by terms, and children of a node.
CELLS, FANOUT = 1 << 22, 16


def terms(text: str | bytes | None) -> list[bytes]:
    """The terms of a text in order."""
    return (text.encode() if isinstance(text, str) else text or b"").translate(_TERMS).split()


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[tuple]:
    """(doc_ids, numbers of terms, table of documents by vocabulary terms) of blocks of documents that have a term."""
    width = len(vocabulary) + 1
    most = max(1, CELLS // width)
    for batch in batches:
        ids = batch.column("doc_id").to_pylist()
        for start in range(0, len(ids), most):
            found = [terms(text.as_buffer().to_pybytes() if text.is_valid else b"")
                     for text in batch.column("text").slice(start, most).cast(pa.binary())]
            kept = [i for i, words in enumerate(found) if words]
            if kept:
                table = np.stack([np.bincount(np.fromiter((vocabulary.get(w, 0) for w in found[i]), np.int64, len(found[i])),
                                              minlength=width) for i in kept])
                yield [ids[start + i] for i in kept], np.array([len(found[i]) for i in kept]), table[:, 1:]


def _levels(leaves: np.ndarray) -> list[np.ndarray]:
    """The leaves' vectors, then the coordinate maxima of ever larger groups of neighbours."""
    levels = [leaves]
    while len(levels[-1]) > FANOUT:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT), axis=0))
    return levels


def _alike(vectors: np.ndarray) -> np.ndarray:
    """An order that puts vectors with the same largest coordinates next to each other."""
    best = np.argmax(vectors, axis=1)
    return np.lexsort((vectors[np.arange(len(vectors)), best], best))


class Best:
    """The k best documents found so far for every item."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.weakest = np.zeros(items)
        self.found: list[list[tuple[float, bool, int]]] = [[] for _ in range(items)]

    def add(self, item: int, scores: np.ndarray, ids: list) -> None:
        """Equal scores go by ascending id, a missing id last."""
        rows = self.found[item] + [(-score, doc_id is None, doc_id or 0) for score, doc_id in zip(scores.tolist(), ids)]
        self.found[item] = sorted(rows)[:self.k]
        if len(self.found[item]) == self.k:
            self.weakest[item] = -self.found[item][-1][0]


def search_block(items: list[np.ndarray], ids: list, documents: np.ndarray, best: Best) -> int:
    """Put the documents into ``best``; ``items`` and the result of ``_levels(documents)`` are the two trees.

    Returns how many pairs of an item and a document were scored one by one.
    """
    docs = _levels(documents)
    scored = 0
    children = lambda nodes, size: np.flatnonzero(np.isin(np.arange(size) // FANOUT, nodes))
    lowest = [best.weakest]
    for _ in items[1:]:
        lowest.append(np.minimum.reduceat(lowest[-1], np.arange(0, len(lowest[-1]), FANOUT)))

    def visit(item_level: int, item: int, doc_level: int, nodes: np.ndarray) -> None:
        nonlocal scored
        asked = items[item_level][item]
        used = np.flatnonzero(asked)
        bound = docs[doc_level][np.ix_(nodes, used)] @ asked[used]
        least = best.weakest[item] if item_level == 0 else lowest[item_level][item]
        near = (bound > 0) & (bound >= least)
        nodes, bound = nodes[near], bound[near]
        if item_level == doc_level == 0:
            scored += len(near)
            best.add(item, bound, [ids[i] for i in nodes.tolist()])
        elif len(nodes) and (doc_level >= item_level and doc_level > 0):
            visit(item_level, item, doc_level - 1, children(nodes, len(docs[doc_level - 1])))
        elif len(nodes):
            for child in range(item * FANOUT, min((item + 1) * FANOUT, len(items[item_level - 1]))):
                visit(item_level - 1, child, doc_level, nodes)

    for root in range(len(items[-1])):
        visit(len(items) - 1, root, len(docs) - 1, np.arange(len(docs[-1])))
    return scored


def _search(docs: DataFrame, rows: list, k: int) -> DataFrame:
    """Rows of (item_id, doc_id, score, item) with the k best of every task for each of the items in ``rows``."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [[vocabulary.setdefault(term, len(vocabulary) + 1) for term in terms(row.text)] for row in rows]
    words = spark.sparkContext.broadcast(vocabulary)

    def count(batches):
        held = np.zeros(len(words.value), np.int64)
        documents = total = 0
        for _, lengths, table in _frequencies(batches, words.value):
            held += (table > 0).sum(axis=0)
            documents, total = documents + len(lengths), total + int(lengths.sum())
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, len(held) + 1)), pa.array([documents, total, *held.tolist()])],
                                         ["place", "n"])

    counts = dict(docs.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect())
    documents, total = counts.pop(-1, 0), counts.pop(0, 0)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(place, 0) + 1)))
                        for place in range(1, len(vocabulary) + 1)], np.int64)
    vectors = np.zeros((len(rows), len(vocabulary)))
    for item, places in enumerate(asked):
        np.add.at(vectors[item], np.array(places, np.int64) - 1, 1)
    order = _alike(vectors * weights)
    tree = spark.sparkContext.broadcast((_levels(vectors[order]), weights))
    item_ids = [rows[i].item_id for i in order.tolist()]

    def search(batches):
        items, weights = tree.value
        best = Best(len(item_ids), k)
        for ids, lengths, table in _frequencies(batches, words.value):
            length = 25 + 75 * lengths * documents // total
            impact = (weights * (1_000_000_000 * table // (1000 * table + 8 * length[:, None]))).astype(float)
            near = _alike(impact)
            search_block(items, [ids[i] for i in near.tolist()], impact[near], best)
        found = [(item_ids[item], None if no_id else doc_id, int(-score), item)
                 for item, rows in enumerate(best.found) for score, no_id, doc_id in rows]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)],
                                             ["item_id", "doc_id", "score", "item"])

    return docs.mapInArrow(search, "item_id long, doc_id long, score long, item long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The k documents that score highest for each item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. A document's score sums the weight of each of the item's terms,
    repeats included, times how much the document is about it; scores are whole
    numbers, exact while an item's sum stays below 2**53. Only scores above zero
    count, equal ones go by ascending doc_id (null last). Null and empty texts
    have no terms. Repeated documents each have a place; equal items count once,
    and items that share an id but not a text each have their own ranks. Without
    documents or items there are no rows.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = -(-items.count() // ITEMS)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long, item long, block int")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            found = found.union(_search(docs, rows, k).withColumn("block", F.lit(block)))
    first = Window.partitionBy("block", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
