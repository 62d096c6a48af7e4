"""Documents that share most of their word n-grams: an exact Jaccard join by prefix trees.

All n-grams have one global order, that of their hashes. Two sets that are alike
enough share one of their first n-grams, so only these prefixes are compared.
N-grams that lie in the same prefixes are one atom with a weight, which leaves
few atoms for a set, however long. The sets that hold an atom become a trie over
their atoms, rarest first. A search walks the trie once for all sets that
begin alike and leaves a subtree when the atoms still to come cannot reach the
overlap that its sets need. The sets that can have a partner then go through the
same join with all their n-grams, which decides exactly.

A group of thousands of near copies needs no pair for each two of them: every set
is first compared with one of its group, and only sets that this has not joined
are looked for after that.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.common import staged
from souk.llm.components import components
from souk.session import brief_shuffles

WORDS, PERCENT = 5, 80
#: A trie holds about this many sets; larger groups are cut up, and each two parts meet.
BLOCK = 4096
#: Sets looked for in a trie at a time.
QUERIES = 1024
#: Parts in which n-grams are shuffled.
PARTS = 2
#: Texts whose whole sets a worker holds at a time.
TEXTS = 64
#: Words whose hashes a worker remembers.
MOST_WORDS = 1 << 20
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = xxhash.xxh64_intdigest(word)
        return self[word]


_HASHES = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's n-grams in lower case; a shorter text is one, a blank one has none."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.int64)
    if len(found) < words:
        return np.array([xxhash.xxh64_intdigest(b" ".join(found), words)], np.uint64).view(np.int64)
    if len(_HASHES) > MOST_WORDS:
        _HASHES.clear()
    hashes = np.fromiter(map(_HASHES.__getitem__, found), np.uint64, len(found))
    count = len(found) - words + 1
    grams = np.zeros(count, np.uint64)
    for place in range(words):  # each step shifts what came before, so the order of words counts
        grams = _mixed(grams + hashes[place:place + count])
    return np.unique(grams.view(np.int64))


def needed(one, other, percent: int):
    """N-grams that two sets of these sizes must share."""
    return -(-percent * (one + other) // (100 + percent))


def kept(size, percent: int):
    """N-grams of a set of this size that one alike enough must have at least."""
    return -(-percent * size // 100)


def possible(sets: Sets, one: np.ndarray, other: np.ndarray, shared: np.ndarray, percent: int) -> np.ndarray:
    """Whether two sets that share so many of the n-grams known of them can be alike enough.

    The side whose known n-grams end first is known there in full on both sides: at
    most what it has beyond them is shared as well. Of whole sets this is exact.
    """
    size, with_ = sets.n[one], sets.n[other]
    spare = np.where(sets.last[one] <= sets.last[other], sets.spare[one], sets.spare[other])
    return ((100 * np.minimum(size, with_) >= percent * np.maximum(size, with_))
            & (shared + spare >= needed(size, with_, percent)))


def _key():
    return F.xxhash64("doc_id", "text")


def _prints(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, key, node, n, grams): every document, the digest of its set, the set's size and its first n-grams.

    Of so many first n-grams, two sets that are alike enough share one.
    """
    def run(batches):
        for batch in batches:
            sets = [shingles(text.as_buffer().to_pybytes() if text.is_valid else b"", words)
                    for text in batch.column("text").cast(pa.binary())]
            parts = [s[:len(s) - kept(len(s), percent) + 1] for s in sets]
            ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int64)])))],
                ["doc_id", "key", "node", "n", "grams"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), _key().alias("key"), "text")
            .mapInArrow(run, "doc_id long, key long, node long, n long, grams array<long>"))


def _atoms(sets: DataFrame) -> DataFrame:
    """(node, n, last, spare, atom, weight): n-grams found in the same sets, more than one, put together.

    An atom's number has that of its sets in its upper 20 bits, so that rare ones come first.
    ``sets`` has node, n and grams, the known n-grams of the set in ascending order.
    """
    # Only the n-gram and its set travel with each n-gram; what is known of the set joins its few atoms.
    def weigh(grams: DataFrame) -> DataFrame:
        signature = (grams.groupBy("gram").agg(F.count("*").alias("holders"), F.bit_xor(F.xxhash64("node")).alias("who"))
                     .where("holders > 1").select("gram", (F.shiftleft(F.least("holders", F.lit((1 << 19) - 1)), 44)
                                                           + F.xxhash64("holders", "who").bitwiseAND((1 << 44) - 1)).alias("atom")))
        return grams.join(signature, "gram").groupBy("node", "atom").agg(F.count("*").cast("int").alias("weight"))

    grams = sets.select("node", F.explode("grams").alias("gram"))
    # A part of the n-grams at a time: only its shuffles are on disk.
    parts = [staged(weigh(grams.where(F.pmod("gram", F.lit(PARTS)) == part)), "weights") for part in range(PARTS)]
    weights = reduce(DataFrame.union, parts).groupBy("node", "atom").agg(F.sum("weight").cast("int").alias("weight"))
    about = sets.select("node", "n", F.element_at("grams", -1).alias("last"), (F.col("n") - F.size("grams")).alias("spare"))
    return about.join(weights, "node")


def _runs(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first, first + 1 and so on, ``count`` numbers for each."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


class Sets(NamedTuple):
    """Sets of whole cells in cell order; the atoms of set i are those from ends[i] to ends[i + 1], in ascending rank."""
    cell: np.ndarray
    node: np.ndarray
    n: np.ndarray
    last: np.ndarray
    spare: np.ndarray
    group: np.ndarray
    asks: np.ndarray
    ends: np.ndarray
    rank: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Sets:
        atoms, weights = (pc.list_flatten(table.column(name)).to_numpy() for name in ("atoms", "weights"))
        sizes = pc.list_value_length(table.column("atoms")).to_numpy()
        return cls(*(table.column(c).to_numpy() for c in ("cell", "node", "n", "last", "spare", "group", "asks")),
                   np.concatenate([[0], np.cumsum(sizes)]), np.unique(atoms, return_inverse=True)[1], weights.astype(np.int64))


class Level(NamedTuple):
    """Trie nodes of one depth, children of a node next to each other."""
    parent: np.ndarray
    rank: np.ndarray
    weight: np.ndarray
    ahead: np.ndarray
    least: np.ndarray
    spare: np.ndarray
    group: np.ndarray
    ended: np.ndarray
    ended_at: np.ndarray


def _band(size: np.ndarray) -> np.ndarray:
    return (np.log(size) / math.log(1.03)).astype(np.int64)


def build_trie(sets: Sets) -> tuple[np.ndarray, list[Level]]:
    """The roots, one for each cell and band of sizes, and the levels below: ``ahead`` is the weight still to come at most,
    ``least`` the smallest size and ``spare`` the most n-grams not known below, ``group`` is the one group there (-1: several)."""
    length = np.diff(sets.ends)
    total = np.concatenate([[0], np.cumsum(sets.weight)])
    width = int(sets.rank.max(initial=0)) + 1
    cells = np.unique(sets.cell, return_inverse=True)[1]
    roots, at = np.unique(cells * 4096 + _band(sets.n), return_inverse=True)
    rows, levels = np.arange(len(length)), []
    for depth in range(int(length.max(initial=0)) + 1):
        if depth:
            rows = rows[length[rows] >= depth]
            keys, at_rows = np.unique(at[rows] * width + sets.rank[sets.ends[rows] + depth - 1], return_inverse=True)
            at[rows] = at_rows
        else:
            keys, at_rows = np.arange(len(roots)) * width, at
        limits = [np.zeros(len(keys), np.int64), np.full(len(keys), 1 << 62), np.zeros(len(keys), np.int64)]
        np.maximum.at(limits[0], at_rows, total[sets.ends[rows + 1]] - total[sets.ends[rows] + depth])
        np.minimum.at(limits[1], at_rows, sets.n[rows])
        np.maximum.at(limits[2], at_rows, sets.spare[rows])
        group = np.zeros(len(keys), np.int64)
        group[at_rows] = sets.group[rows]
        several = np.zeros(len(keys), bool)
        several[at_rows[group[at_rows] != sets.group[rows]]] = True
        weight = np.zeros(len(keys), np.int64)
        if depth:
            weight[at_rows] = sets.weight[sets.ends[rows] + depth - 1]
        ended = rows[length[rows] == depth]
        ended = ended[np.argsort(at[ended], kind="stable")]
        levels.append(Level(keys // width, keys % width, weight, *limits, np.where(several, -1, group), ended, at[ended]))
    return roots, levels


def search_trie(sets: Sets, roots: np.ndarray, levels: list[Level], queries: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a set of its cell, in another group, that can be alike enough.

    All queries go down together: those that begin alike share their way, and a
    way ends where what is still to come cannot reach the overlap that is needed.
    """
    width = int(sets.rank.max(initial=0)) + 1
    keys = np.repeat(np.arange(len(sets.n)), np.diff(sets.ends)) * width + sets.rank
    total = np.concatenate([[0], np.cumsum(sets.weight)])
    cells = np.unique(sets.cell, return_inverse=True)[1][queries] * 4096
    low = np.searchsorted(roots, cells + _band(kept(sets.n[queries], percent)))
    count = np.searchsorted(roots, cells + _band(100 * sets.n[queries] // percent + 1), side="right") - low
    query, node = np.repeat(queries, count), _runs(low, count)
    shared, left = np.zeros(len(query), np.int64), total[sets.ends[query + 1]] - total[sets.ends[query]]
    found: list[np.ndarray] = []
    for depth, level in enumerate(levels):
        if depth:
            low = np.searchsorted(level.parent, node)
            count = np.searchsorted(level.parent, node, side="right") - low
            query, shared, node = np.repeat(query, count), np.repeat(shared, count), _runs(low, count)
            wanted = query * width + level.rank[node]
            place = np.searchsorted(keys, wanted)
            has = keys[np.minimum(place, len(keys) - 1)] == wanted
            shared = shared + np.where(has, level.weight[node], 0)
            left = total[sets.ends[query + 1]] - total[place + has]
        size = sets.n[query]
        open_ = ((level.group[node] != sets.group[query])
                 & (shared + np.minimum(left, level.ahead[node]) + np.maximum(sets.spare[query], level.spare[node])
                    >= needed(size, np.maximum(level.least[node], kept(size, percent)), percent)))
        query, node, shared, left = query[open_], node[open_], shared[open_], left[open_]
        low = np.searchsorted(level.ended_at, node)
        count = np.searchsorted(level.ended_at, node, side="right") - low
        one, other, both = np.repeat(query, count), level.ended[_runs(low, count)], np.repeat(shared, count)
        good = (sets.group[one] != sets.group[other]) & possible(sets, one, other, both, percent)
        found.append(np.stack([one[good], other[good]]))
        if not len(query):
            break
    pairs = np.concatenate(found, axis=1)
    return pairs[0], pairs[1]


def joining(one: np.ndarray, other: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Places of pairs that join the same groups as all pairs do, each of them two groups that were apart.

    ``root`` has for each group the one it has joined, itself at first, and is brought up to date.
    """
    chosen = [np.zeros(0, np.int64)]
    places = np.arange(len(one))
    while True:
        a, b = root[one[places]], root[other[places]]
        apart = a != b
        places, low, high = places[apart], np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        if not len(places):
            return np.concatenate(chosen)
        high, first = np.unique(high, return_index=True)  # each joins one below it, so no circle can close
        chosen.append(places[first])
        root[high] = low[first]
        while (root[root] != root).any():
            root[:] = root[root]


def _whole_cells(batches):
    """Tables of rows in cell order that never part a cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        if held and len(cells) and sum(map(len, held)) >= BLOCK:
            rest = int(np.searchsorted(cells, held[-1].column("cell")[-1].as_py(), side="right"))
            held.append(batch.slice(0, rest))
            if rest < len(cells):
                yield pa.Table.from_batches(held)
                held = [batch.slice(rest)]
        elif len(cells):
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _pairs(a, b) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _alike(atoms: DataFrame, percent: int, hubs: bool, known: bool = False) -> DataFrame:
    """Pairs (a, b) of sets in different groups that can be alike enough; a is one that asks.

    ``atoms`` has columns group and asks. With ``hubs``, each set is only compared
    with one. The hub of an atom is that of its sets with most in common with all
    others: edited copies lie around the text they were made from. With ``known``, only so many
    pairs come out that each set with a partner is in one of them, otherwise only
    so many that they join the same groups as all pairs do.
    """
    # Two sets are compared where their first common atom is. Each place needs only the atoms from there on,
    # and no set is sent where too few of its n-grams are left.
    onwards, upto = Window.partitionBy("node").orderBy(F.desc("atom")), Window.partitionBy("node").orderBy("atom")
    steps = (atoms.withColumn("place", F.row_number().over(upto)).withColumn("left", F.sum("weight").over(onwards))
             .where((F.col("spare") > 0) | (100 * F.col("left") >= percent * F.col("n"))))
    mixed = [F.min("group").alias("low"), F.max("group").alias("high"), F.max("asks").alias("asked")]
    every, own = F.sequence(F.lit(0), F.col("blocks") - 1), F.pmod(F.xxhash64("node"), "blocks").cast("int")
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    if hubs:
        central = (atoms.groupBy("node", "n").agg(F.sum(F.shiftright("atom", 44) * F.col("weight")).alias("common"))
                   .select("node", (F.col("common") / F.col("n")).alias("central")))
        hub = (steps.join(central, "node").groupBy("atom").agg(*mixed, F.max(F.struct("central", "node", "n")).alias("hub"))
               .where("low != high and asked").select("atom", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")))
        # A set meets only the hub that it has most in common with, once and with all their atoms.
        met = (steps.select("node", "n", "atom", "weight").join(hub, "atom").where("node != hub")
               .where(100 * F.least("n", "hub_n") >= percent * F.greatest("n", "hub_n"))
               .groupBy("node", "hub").agg(F.sum("weight").alias("common")).groupBy("node").agg(F.max_by("hub", F.struct("common", "hub")).alias("hub")))
        parts = met.groupBy("hub").agg(blocks)
        rows = (met.join(parts, "hub").select("hub", "node", own.alias("part"), F.lit(True).alias("later"))
                .union(parts.select("hub", F.col("hub").alias("node"), F.explode(every), F.lit(False))).withColumn("place", F.lit(1)))
        cell = F.xxhash64("hub", "part")
    else:
        shared = steps.groupBy("atom").agg(*mixed, blocks).where("low != high and asked").select("atom", "blocks")
        rows = (steps.select("node", "atom", "place").join(shared, "atom").withColumn("own", own).withColumn("later", F.lit(True))
                .withColumn("part", F.explode(every)))
        cell = F.xxhash64("atom", F.least("own", "part"), F.greatest("own", "part"))

    def with_hub(batches):
        for table in _whole_cells(batches):
            sets = Sets.of(table)
            width = int(sets.rank.max()) + 1
            hub = np.searchsorted(sets.cell, sets.cell)
            row = np.repeat(np.arange(len(hub)), np.diff(sets.ends))
            common = np.isin(hub[row] * width + sets.rank, row * width + sets.rank)
            shared = np.bincount(row, weights=common * sets.weight, minlength=len(hub)).astype(np.int64)
            good = (sets.group != sets.group[hub]) & possible(sets, np.arange(len(hub)), hub, shared, percent)
            yield _pairs(sets.node[good], sets.node[hub[good]])

    def with_all(batches):
        for table in _whole_cells(batches):
            sets = Sets.of(table)
            roots, levels = build_trie(sets)
            asking = np.flatnonzero(sets.asks)
            names, group = np.unique(sets.group, return_inverse=True)
            joined, seen = np.arange(len(names)), np.zeros(len(group), bool)
            for start in range(0, len(asking), QUERIES):
                one, other = search_trie(sets, roots, levels, asking[start:start + QUERIES], percent)
                if known:  # a pair for each set that had none
                    fresh = [np.unique(side, return_index=True) for side in (one, other)]
                    first = np.union1d(*(place[~seen[found]] for found, place in fresh))
                    seen[one], seen[other] = True, True
                else:  # sets of groups that have joined need no comparing
                    first = joining(group[one], group[other], joined)
                    sets = sets._replace(group=names[joined[group]])
                yield _pairs(sets.node[one[first]], sets.node[other[first]])

    paths = (atoms.groupBy("node", "n", "last", "spare", "group", "asks")
             .agg(F.array_sort(F.collect_list(F.struct("atom", "weight"))).alias("path"))
             .withColumn("atoms", F.col("path.atom")).withColumn("weights", F.col("path.weight")).drop("path"))
    onward = [F.expr(f"slice({name}, place, size({name}))").alias(name) for name in ("atoms", "weights")]
    return (rows.select(cell.alias("cell"), "node", "place", "later").join(paths, "node")
            .select("cell", "node", "n", "last", "spare", "group", "asks", *onward, "later")
            .repartition("cell").sortWithinPartitions("cell", "later", "node").drop("later")
            .mapInArrow(with_hub if hubs else with_all, "a long, b long"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()


def _whole_sets(texts: DataFrame, words: int) -> DataFrame:
    """(node, n, grams) of (node, text)."""
    def run(batches):
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                sets = [shingles(text.as_buffer().to_pybytes(), words) for text in batch.column("text").cast(pa.binary())]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array(np.diff(ends).astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["node", "n", "grams"])

    return texts.select("node", "text").mapInArrow(run, "node long, n long, grams array<long>")


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Every document's number of n-grams and its group: doc_id, n_shingles, component_id.

    ``docs`` has doc_id and text; other columns are ignored. A document's set has
    its distinct runs of ``words`` words in lower case (A to Z), or all words if
    there are fewer. Documents link if their sets share ``percent`` of their
    union; ``component_id`` is the smallest doc_id that links reach, null if all
    ids there are null. Null, empty and blank texts have no n-grams and link with
    nothing. Rows that repeat an id each get a row. An empty table gives no rows.
    """
    with brief_shuffles(docs.sparkSession):
        prints = staged(_prints(docs, words, percent), "jaccard")
        nodes = prints.where("n > 0").groupBy("node", "n").agg(F.min("key").alias("key"), F.min("doc_id").alias("least"),
                                                               F.first("grams").alias("grams"))
        alone = lambda atoms: atoms.withColumn("group", F.col("node")).withColumn("asks", F.lit(True))
        # Which sets can have a partner at all, as far as their first n-grams tell.
        atoms = staged(_atoms(nodes), "atoms")
        near = staged(_ends(_alike(alone(atoms), percent, True)), "near")
        asking = alone(atoms).drop("asks").join(near.withColumn("known", F.lit(True)), "node", "left").withColumn("asks", F.col("known").isNull()).drop("known")
        near = near.union(staged(_ends(_alike(asking, percent, False, known=True)), "near")).distinct()
        chosen = staged(near.join(nodes.select("node", "key"), "node"), "chosen")
        # The whole sets of those few decide. Each has one text, so rows that repeat it go where the join left them.
        texts = docs.select(_key().alias("key"), "text").join(chosen, "key").dropDuplicates(["key"])
        atoms = alone(staged(_atoms(staged(_whole_sets(texts, words), "whole")), "atoms"))
        links = staged(_alike(atoms, percent, True), "linked")
        joined = atoms.join(components(links), "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root")
        roots = components(links.union(staged(_alike(joined, percent, False), "linked")))
    rooted = nodes.select("node", "least").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("node", "component_id")
    return prints.join(named, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
