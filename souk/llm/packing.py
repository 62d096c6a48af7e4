"""Harmonic packing of token ids into sequences of one length.

A piece of length n belongs to the class k whose share of the capacity, C // k,
it just fits; k pieces of a class fill one sequence. Documents are cut so that
nearly every piece almost fills its share. Each task fills the bins of its own
documents, so nothing is shuffled.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from souk.llm.common import once_per_worker, whole_text
from souk.llm.tokens import WordIds

CAPACITY = 2048
#: A piece may leave this part of its share empty; pieces of classes above SMALL are never cut.
SLACK, SMALL = 1 / 64, 16
END_ID = 1
VOCABULARY = "word_bpe_49k.json"

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def cut(length: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths of the pieces of a document."""
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        k = capacity // rest
        share = capacity // k
        piece = rest if k >= SMALL or share - rest <= share * SLACK else capacity // (k + 1)
        pieces.append(piece)
        rest -= piece
    return pieces


class Bins:
    """The open sequences of one task, one for each class; rows appear when a sequence is full."""

    def __init__(self, first_id: int, capacity: int = CAPACITY):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        for length in cut(total, self.capacity):
            k = self.capacity // length
            self.open[k].append((doc_id, start, length, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(self.open[k]) == k:
                self._close(self.open.pop(k))

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.rows.append((*piece, self.next_id, offset))
            offset += piece[2]
        self.next_id += 1

    def finish(self) -> None:
        """Join what is left end to end and cut it into full sequences, the last ones at powers of two."""
        pieces = [piece for k in sorted(self.open) for piece in self.open[k]][::-1]
        left = sum(piece[2] for piece in pieces)
        while left:
            size = room = min(self.capacity, 1 << (left.bit_length() - 1))
            filled = []
            while room:
                doc_id, start, length, ids, total = pieces.pop()
                taken = min(length, room)
                filled.append((doc_id, start, taken, ids[:4 * taken], total))
                if taken < length:
                    pieces.append((doc_id, start + taken, length - taken, ids[4 * taken:], total))
                room -= taken
            self._close(filled)
            left -= size
        self.open.clear()

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * len(_SCHEMA)
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCHEMA)], schema=_SCHEMA)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY, end_id: int = END_ID,
         capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``docs`` has doc_id and text; other columns are ignored. Every document
    ends with ``end_id``, which is all that a null or empty text has. ``ids`` holds
    little-endian unsigned 32-bit integers. Rows that repeat an id are packed
    each for itself. A sequence has ``capacity`` tokens with its padding; the
    last few of a task are whole at a power of two. An empty table gives no rows.
    """
    end = end_id.to_bytes(4, "little")

    vocabulary_words = once_per_worker(docs.sparkSession, lambda: WordIds(vocabulary, tokenizer_dir))

    def run(batches):
        words = vocabulary_words()
        bins = Bins(TaskContext.get().partitionId() << 40, capacity)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                bins.add(doc_id, words.encode(text) + end)
                if len(bins.rows) >= 4096:
                    yield bins.take()
        bins.finish()
        yield bins.take()

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, length long, ids binary, doc_tokens long, "
                                "sequence_id long, offset long")
