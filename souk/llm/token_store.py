"""A store of token ids: one compressed frame per document, one dictionary for all.

A store is a folder with three Parquet tables that Spark writes and reads:

  dictionary  the shared zstandard dictionary and its SHA-256
  blocks      frames end to end in ascending doc_id order, with an index of where each one lies
  parts       how many ids come before each part of the blocks

One document is read by opening the block whose id range holds it and
decompressing its own frame only.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.common import once_per_worker, whole_text
from souk.llm.tokens import WordIds

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
#: The dictionary is trained on this many documents at most, each of at most so many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 1000, 8000
DICTIONARY_BYTES = 64 << 10
#: Frames are gathered into blocks of about this many bytes.
BLOCK_BYTES = 4 << 20

_ENTRY = "struct<doc_id: bigint, start: bigint, n_tokens: bigint, at: bigint, size: bigint>"
_ENTRIES = pa.list_(pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "at", "size")]))


def _encoder(vocabulary: str, tokenizer_dir: str | None, end_id: int):
    words, end = WordIds(vocabulary, tokenizer_dir), end_id.to_bytes(4, "little")
    return lambda text: words.encode(text) + end


def train_dictionary(docs: DataFrame, vocabulary: str, tokenizer_dir: str | None, end_id: int) -> bytes:
    """A dictionary for short documents, from a bounded sample chosen by hash.

    With too few samples to train on, the samples themselves are the dictionary.
    """
    short = (docs.select(whole_text().alias("text")).where(F.length("text").between(1, SAMPLE_CHARS))
             .withColumn("hash", F.xxhash64("text")))
    # Tasks send hashes to choose from, not texts; copies of a text teach nothing more.
    chosen = short.select("hash").distinct().orderBy("hash").limit(SAMPLE_ROWS)
    sample = short.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.first("text").alias("text")).orderBy("hash").collect()
    encode = _encoder(vocabulary, tokenizer_dir, end_id)
    samples = [encode(row["text"]) for row in sample]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(data: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(data) if data else None


def write_store(docs: DataFrame, path: str, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY,
                end_id: int = END_ID) -> None:
    """Encode every document and write the store at ``path``, which must not exist.

    ``docs`` has doc_id and text; other columns are ignored. Null texts count as
    empty and have the end id only. Rows without a doc_id come first; rows that
    repeat one follow each other. An empty table gives an empty store.
    """
    spark = docs.sparkSession
    data = train_dictionary(docs, vocabulary, tokenizer_dir, end_id)
    digest = hashlib.sha256(data).hexdigest()
    spark.createDataFrame([(digest, bytearray(data))], "hash string, data binary").coalesce(1).write.parquet(
        f"{path}/dictionary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile(
        "id", [i / parts for i in range(1, parts)], 1 / (4 * parts)) if parts > 1 else []

    encoder = once_per_worker(spark, lambda: _encoder(vocabulary, tokenizer_dir, end_id))

    def compress(batches):
        encode = encoder()
        frames = zstandard.ZstdCompressor(level=3, dict_data=_dictionary(data), write_dict_id=False)
        for batch in batches:
            doc_ids = batch.column("doc_id")
            places = np.searchsorted(bounds, doc_ids.to_numpy(zero_copy_only=False).astype(float), side="right")
            ids = [encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(doc_ids.is_null().to_numpy(zero_copy_only=False), 0, places), pa.int32()), doc_ids,
                 pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([frames.compress(i) for i in ids], pa.binary())],
                ["part", "doc_id", "n_tokens", "frame"])

    def gather(batches):
        entries, frames, part, start, at = [], [], None, 0, 0

        def block():
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([digest]), pa.array([entries[0]["doc_id"]], pa.int64()),
                 pa.array([entries[-1]["doc_id"]], pa.int64()), pa.array([sum(e["n_tokens"] for e in entries)], pa.int64()),
                 pa.array([entries], _ENTRIES), pa.array([b"".join(frames)], pa.binary())],
                ["part", "dictionary", "first_id", "last_id", "n_tokens", "entries", "frames"])

        for batch in batches:
            for row in batch.to_pylist():
                if entries and (row["part"] != part or at >= BLOCK_BYTES):
                    yield block()
                    entries, frames, at = [], [], 0
                if row["part"] != part:
                    part, start = row["part"], 0
                entries.append({"doc_id": row["doc_id"], "start": start, "n_tokens": row["n_tokens"], "at": at,
                                "size": len(row["frame"])})
                frames.append(row["frame"])
                start, at = start + row["n_tokens"], at + len(row["frame"])
        if entries:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    (rows.mapInArrow(compress, "part int, doc_id long, n_tokens long, frame binary")
     .repartitionById(parts, F.col("part")).sortWithinPartitions("part", "doc_id", "n_tokens", "frame")
     .mapInArrow(gather, f"part int, dictionary string, first_id long, last_id long, n_tokens long, "
                         f"entries array<{_ENTRY}>, frames binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))
    # One row for each part, so the running total sees as many rows as there are shuffle partitions.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
     .select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("ids_before"))
     .coalesce(1).write.parquet(f"{path}/parts"))


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start, n_tokens, ids of all documents, or of the few named in ``doc_ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    stored = spark.read.parquet(f"{path}/dictionary").first()
    digest, data = stored["hash"], bytes(stored["data"])
    if hashlib.sha256(data).hexdigest() != digest:
        raise ValueError(f"the dictionary of {path} does not match its hash")
    wanted = None if doc_ids is None else set(doc_ids)

    def decompress(batches):
        frames = zstandard.ZstdDecompressor(dict_data=_dictionary(data))
        for batch in batches:
            for before, entries, block in zip(*(batch.column(c) for c in ("ids_before", "entries", "frames"))):
                view = memoryview(block.as_buffer())
                found = [e for e in entries.as_py() if wanted is None or e["doc_id"] in wanted]
                for at in range(0, len(found), 512):
                    some = found[at:at + 512]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([e["doc_id"] for e in some], pa.int64()),
                         pa.array([before.as_py() + e["start"] for e in some], pa.int64()),
                         pa.array([e["n_tokens"] for e in some], pa.int64()),
                         pa.array([frames.decompress(view[e["at"]:e["at"] + e["size"]]) for e in some], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(f"{path}/blocks").where(F.col("dictionary") == digest)
    if doc_ids is not None:
        blocks = blocks.where(F.lit(False) if not doc_ids else (F.col("first_id") <= max(doc_ids)) & (F.col("last_id") >= min(doc_ids)))
    parts = F.broadcast(spark.read.parquet(f"{path}/parts"))  # as many rows as shuffle partitions
    return (blocks.join(parts, "part").select("ids_before", "entries", "frames")
            .mapInArrow(decompress, "doc_id long, start long, n_tokens long, ids binary"))
