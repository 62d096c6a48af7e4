"""Exact duplicates by composable polynomial fingerprints.

A text is a polynomial over its bytes, evaluated at a fixed point modulo two
primes. Chunks are evaluated side by side as one matrix product, and neighbours
combine by shifting the left value by the length of the right one, so a huge
document costs no more memory than a block and its blocks can be hashed in any
order. Texts with equal fingerprints are then compared chunk by chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.common import keep_rows, staged, whole_text

SPACE = b" \t\n\x0b\x0c\r"
PRIMES = np.array([2147483647, 2147483629], dtype=np.int64)
POINTS = np.array([911382323, 972663749], dtype=np.int64)
#: Bytes evaluated as one matrix row: 256 products below 2**39 add up exactly in a double.
CHUNK = 256
#: Bytes hashed at a time, and characters compared at a time.
BLOCK = 1 << 20
#: Bits of the filter that picks the texts to compare: 2**25 bits are 4 MB whatever the input.
FILTER_BITS = 1 << 25


def _powers(base: np.ndarray, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo the primes, one row each."""
    out = np.ones((1, 2), dtype=np.int64)
    step = base % PRIMES
    while len(out) < count:
        out = np.concatenate([out, out * step % PRIMES])
        step = step * step % PRIMES
    return out[:count]


_ROW = _powers(POINTS, CHUNK)[::-1].astype(np.float64)
_STEP = np.array([pow(int(b), CHUNK, int(p)) for b, p in zip(POINTS, PRIMES)], dtype=np.int64)
_SHIFTS = _powers(_STEP, BLOCK // CHUNK)[::-1]


def block_hash(data: bytes) -> np.ndarray:
    """The polynomial value of at most BLOCK bytes under both primes."""
    rows = -(-len(data) // CHUNK)
    padded = np.frombuffer(data.rjust(rows * CHUNK, b"\0"), dtype=np.uint8).reshape(rows, CHUNK)
    values = (padded.astype(np.float64) @ _ROW).astype(np.int64) % PRIMES
    return (values * _SHIFTS[len(_SHIFTS) - rows:] % PRIMES).sum(axis=0) % PRIMES


def combine(left: np.ndarray, right: np.ndarray, right_length: int) -> np.ndarray:
    """The value of two neighbouring parts from their own values and the length of the right one."""
    shift = np.array([pow(int(b), right_length, int(p)) for b, p in zip(POINTS, PRIMES)], dtype=np.int64)
    return (left * shift + right) % PRIMES


def fingerprint(data: bytes) -> int:
    """62 bits: both polynomial values of the whole text."""
    value = block_hash(data[:BLOCK])
    for at in range(BLOCK, len(data), BLOCK):
        part = data[at:at + BLOCK]
        value = combine(value, block_hash(part), len(part))
    return int(value[0]) << 31 | int(value[1])


def _normalised(column: pa.Array) -> list[bytes]:
    return [text.translate(None, SPACE) for text in column.cast(pa.binary()).to_pylist()]


def fingerprints(docs: DataFrame) -> DataFrame:
    """(_id, _hash, chars, print, size, text_sha256) of every row; null texts count as empty."""
    def run(batches):
        for batch in batches:
            texts = _normalised(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_hash"), batch.column("chars"),
                 pa.array([fingerprint(t) for t in texts], pa.int64()),
                 pa.array([len(t) for t in texts], pa.int64()),
                 pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["_id", "_hash", "chars", "print", "size", "text_sha256"])

    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"),
                       F.length(whole_text()).cast("long").alias("chars"), whole_text().alias("text"))
    return rows.mapInArrow(run, "_id long, _hash long, chars long, print long, size long, text_sha256 string")


def _repeated_filter(prints: DataFrame) -> bytes:
    """A bit for the remainder of every fingerprint that occurs more than once."""
    words = (prints.groupBy("print", "size").count().where("count > 1")
             .select((F.col("print") % FILTER_BITS + 1).alias("place"))
             .groupBy(F.expr("bitmap_bucket_number(place)").alias("bucket"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits")).collect())
    bits = bytearray(FILTER_BITS // 8)
    for bucket, word in words:
        bits[(bucket - 1) * len(word):bucket * len(word)] = word
    return bytes(bits)


def mixed_groups(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """(print, size) of groups whose texts differ after all, found by comparing them chunk by chunk.

    A filter of fixed size keeps texts that occur once out of the shuffle; what
    it lets through by chance costs time only. Equal chunks meet in the map
    tasks first, so thousands of copies send one row from each.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_filter(prints))

    def chunks(batches):
        bits = repeated.value
        for batch in batches:
            rows = []
            for text in _normalised(batch.column("text")):
                key = fingerprint(text)
                at = key % FILTER_BITS
                if bits[at >> 3] >> (at & 7) & 1:
                    rows += [(key, len(text), part, text[part:part + BLOCK]) for part in range(0, len(text) or 1, BLOCK)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in
                     zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["print", "size", "part", "chunk"])

    compared = (docs.select(whole_text().alias("text"))
                .mapInArrow(chunks, "print long, size long, part long, chunk binary").distinct())
    return compared.groupBy("print", "size", "part").count().where("count > 1").select("print", "size").distinct()


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    ``docs`` has doc_id and text; other columns are ignored. Texts are equal
    when they are identical without ASCII white space; null counts as empty, so
    null, empty and blank texts are one group. The longest original text stays,
    then the smallest doc_id (a null id last). Rows that repeat both id and text
    get the same answer. An empty table gives no rows.

    Returns doc_id, keep_id, group_size, kept, text_sha256, and _hash, the hash
    of the original text that tells rows with one doc_id apart.
    """
    prints = staged(fingerprints(docs), "exact-dedup")
    mixed = mixed_groups(docs, prints).withColumn("mixed", F.lit(True))
    # Fingerprints that stand for several texts are told apart by the texts' SHA-256.
    keyed = (prints.join(mixed, ["print", "size"], "left")
             .withColumn("variant", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")))
    groups = keyed.groupBy("print", "size", "variant").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("chars")).alias("shorter"), F.col("_id").isNull().alias("no_id"), "_id", "_hash"))
        .alias("first"))
    return keyed.join(groups, ["print", "size", "variant"]).select(
        F.col("_id").alias("doc_id"), F.col("first._id").alias("keep_id"), "group_size",
        (F.col("_id").eqNullSafe(F.col("first._id")) & (F.col("_hash") == F.col("first._hash"))).alias("kept"),
        "text_sha256", "_hash")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, one for each group of equal texts, with their columns as they were."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), "_hash")
    return keep_rows(docs, kept)
