"""Near-duplicates: components of SimHash fingerprints within a few bits of each other.

Fingerprints that differ in at most r bits agree in at least one of r + 1 bands,
so each band value is a shard whose members need only meet each other. A shard
becomes a BK-tree, whose children are keyed by their distance to the parent, and
a search follows only the edges within the radius. Equal fingerprints are one
node, and a shard tells which nodes hang together, never all of its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.common import keep_rows, staged, whole_text
from souk.llm.components import components

WORDS, RADIUS, SEED = 3, 3, 42
#: A shard with more fingerprints is cut into blocks of about this many, and each two blocks meet in one tree.
BLOCK = 4096
#: Steps of a search that are held at a time.
STEPS = 4_000_000
#: Shingles counted at a time.
SHINGLES = 1 << 16


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """Each bit is set if it is in more than half of the shingles' hashes; 0 without a word."""
    found = text.lower().split()
    if not found:
        return 0
    shingles = list(zip(*(found[i:] for i in range(words)))) or [tuple(found)]
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(shingles), SHINGLES):
        part = shingles[at:at + SHINGLES]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in part), dtype="<u8", count=len(part))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(shingles), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """(_id, _hash, print) of every row."""
    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_hash"),
                                              pa.array([fingerprint(t, words) for t in texts], pa.int64())],
                                             ["_id", "_hash", "print"])

    return (docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"), whole_text().alias("text"))
            .mapInArrow(run, "_id long, _hash long, print long"))


def tree_links(prints: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the position of a linked one in its shard, or its own; ``shard`` is sorted.

    All shards' BK-trees are built and searched at once, level by level.
    """
    size = len(prints)
    apart = lambda a, b: np.bitwise_count(prints[a] ^ prints[b]).astype(np.int64)
    first = np.searchsorted(shard, shard)
    at = first.copy()
    moving = np.flatnonzero(at != np.arange(size))
    keys, children = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(moving):  # the first to reach an edge becomes its child, the others go on from there
        edge = at[moving] * 65 + apart(moving, at[moving])
        taken, child, place = np.unique(edge, return_index=True, return_inverse=True)
        keys.append(taken)
        children.append(moving[child])
        at[moving] = moving[child][place]
        moving = moving[at[moving] != moving]
    key, child = np.concatenate(keys), np.concatenate(children)
    order = np.argsort(key)
    key, child = key[order], child[order]

    root = np.arange(size)
    members = np.searchsorted(shard, shard, side="right") - first
    block = np.cumsum(members) // STEPS
    for queries in np.split(np.arange(size), np.flatnonzero(np.diff(block)) + 1):
        node = first[queries]
        while len(queries):
            distance = apart(queries, node)
            near = distance <= radius
            _join(root, queries[near], node[near])
            low = np.searchsorted(key, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(key, node * 65 + np.minimum(distance + radius, 64), side="right")
            count = high - low
            queries = np.repeat(queries, count)
            node = child[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    return root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each two linked positions; the smallest position is a set's root."""
    while True:
        one, other = root[a], root[b]
        differ = one != other
        if not differ.any():
            return
        np.minimum.at(root, np.maximum(one, other)[differ], np.minimum(one, other)[differ])
        while (root[root] != root).any():
            root[:] = root[root]


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of distinct fingerprints that connect all those within ``radius`` bits; ``prints`` has column print."""
    bands = radius + 1
    width = 64 // bands
    band = [F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", i * width).bitwiseAND(
        (1 << width) - 1 if i < bands - 1 else (1 << (64 - i * width)) - 1).alias("value")) for i in range(bands)]
    rows = prints.select("print", F.explode(F.array(*band)).alias("shard")).select("print", "shard.*")
    large = (rows.groupBy("band", "value").count().where(F.col("count") > BLOCK)
             .select("band", "value", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    placed = (rows.join(large, ["band", "value"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("print", F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))

    def search(batches):
        held: list[pa.RecordBatch] = []

        def found():
            table = pa.Table.from_batches(held)
            prints, cells = table.column("print").to_numpy(), table.column("cell").to_numpy()
            root = tree_links(prints.view(np.uint64), cells, radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

        for batch in batches:
            cells = batch.column("cell").to_numpy()
            if held and len(cells) and sum(map(len, held)) >= 1 << 18:
                # Whole cells only: what belongs to the last one held goes with it.
                rest = int(np.searchsorted(cells, held[-1].column("cell")[-1].as_py(), side="right"))
                held.append(batch.slice(0, rest))
                if rest < len(cells):
                    yield found()
                    held = [batch.slice(rest)]
            elif len(cells):
                held.append(batch)
        if held:
            yield found()

    return placed.repartition("cell").sortWithinPartitions("cell", "print").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """Every document's fingerprint and component: doc_id, fingerprint, component_id; _hash of its text, _root of its component.

    ``docs`` has doc_id and text; other columns are ignored. Texts are compared by
    their shingles of ``words`` words in lower case (A to Z); null, empty and blank
    texts have fingerprint zero. ``component_id`` is the smallest doc_id that links
    of at most ``radius`` differing bits reach, null if all ids there are null.
    Rows that repeat an id each get a row. An empty table gives no rows.
    """
    prints = staged(fingerprints(docs, words), "simhash")
    nodes = prints.groupBy("print").agg(F.min("_id").alias("least"))
    roots = components(links(nodes.select("print"), radius)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("print", "root", "component_id"), "print").select(
        F.col("_id").alias("doc_id"), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id", "_hash", F.col("root").alias("_root"))


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, radius: int = RADIUS) -> DataFrame:
    """One document of each component, the one with the smallest doc_id (null last), with its columns as they were."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("_id"), "_hash"))
    return keep_rows(docs, near_duplicates(docs, words, radius).groupBy("_root").agg(first.alias("first")).select("first.*"))
