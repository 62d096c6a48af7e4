"""SentencePiece encoding and decoding as a shortest path through a transducer.

The transducer is composed of the normaliser (blanks become the piece mark),
an acceptor of all pieces, and byte fallback for characters without a piece.
Composed with a word it gives a lattice of pieces. In the tropical semiring an
arc that merging would never leave standing next to its predecessor weighs
infinity; one path of finite weight remains, and that is the encoding.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.common import once_per_worker, tokenizer_file, whole_text

MODEL = "piece_bpe_32k.model"
MARK = "▁"
#: Words remembered at a time, and the longest that is.
MOST_WORDS, LONGEST_WORD = 1_000_000, 64
#: Blanks belong to the word after them; no piece holds a line break.
_WORD = re.compile(r"[ ▁]*[^ ▁\n]+|[ ▁]+|\n")


class Transducer(NamedTuple):
    """A compiled model. ``halves`` has the two pieces that a piece was last merged from."""
    ids: dict[str, int]
    order: dict[str, float]
    halves: dict[str, tuple[str, str]]
    byte_ids: list[int]
    output: list[bytes]
    longest: int
    neighbours: set[str]
    prefixed: bool


def _merge(text: str, order: dict[str, float]) -> list[str]:
    """Merge neighbours, best piece first, until no two form a piece; used to take pieces apart."""
    parts = list(text)
    while len(parts) > 1:
        best, at = min((order.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best == math.inf:
            break
        if len(parts) == 2:
            return parts
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts


def compile_model(path: str) -> Transducer:
    """Read a merge-based SentencePiece model with byte fallback and an identity normaliser."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    with open(path, "rb") as file:
        model = proto.ModelProto.FromString(file.read())
    rules, pieces = model.normalizer_spec, model.pieces
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
        raise ValueError("only merge-based models with byte fallback are supported")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
        raise ValueError("only the identity normaliser with marked blanks is supported")
    normal = {p.piece: i for i, p in enumerate(pieces) if p.type == 1}
    order = {text: -pieces[i].score for text, i in normal.items() if len(text) > 1}
    halves = {text: tuple(parts) for text in order if len(parts := _merge(text, order)) == 2}
    ids = {text: i for text, i in normal.items() if len(text) == 1 or text in halves}
    byte_ids = [next(i for i, p in enumerate(pieces) if p.piece == f"<0x{b:02X}>") for b in range(256)]
    output = [p.piece.replace(MARK, " ").encode() if p.type == 1 else b"" for p in pieces]
    for byte, at in enumerate(byte_ids):
        output[at] = bytes([byte])
    return Transducer(ids, order, halves, byte_ids, output, max(map(len, ids)),
                      {text[i:i + 2] for text in ids for i in range(len(text) - 1)}, rules.add_dummy_prefix)


class Encoder(dict):
    """Ids of a word as little-endian unsigned 32-bit integers, remembered for words seen before."""

    def __init__(self, machine: Transducer):
        super().__init__()
        self.machine = machine
        self.apart: dict[tuple[str, str], bool] = {}

    def _stand_apart(self, left: str, right: str) -> bool:
        """Whether merging leaves a border between two pieces: undo their merges, the latest first.

        The border is lost if the parts that touch it could have merged before
        the merge just undone; of equal merges the left one comes first.
        """
        order, halves, latest = self.machine.order, self.machine.halves, (math.inf, 0)
        while True:
            if (order.get(left + right, math.inf), 1) < latest:
                return False
            undo_left, undo_right = order.get(left, -math.inf), order.get(right, -math.inf)
            if undo_left == undo_right == -math.inf:
                return True
            if undo_left > undo_right:
                latest, left = (undo_left, 1), halves[left][1]
            else:
                latest, right = (undo_right, 2), halves[right][0]

    def _path(self, word: str) -> list[str]:
        """The finite path through the word's lattice, looked for along the longest arcs first."""
        ids, apart, size = self.machine.ids, self.apart, len(word)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, length = 0, min(self.machine.longest, size)
        while at < size:
            before = path[-1] if path else ""
            while length:
                piece = word[at:at + length]
                if (piece in ids or length == 1) and (at + length, piece) not in dead:
                    pair = (before, piece)
                    if pair not in apart:
                        apart[pair] = not before or self._stand_apart(before, piece)
                    if apart[pair]:
                        break
                length -= 1
            if length:
                path.append(piece)
                at += length
                length = min(self.machine.longest, size - at)
            else:
                piece = path.pop()
                dead.add((at, piece))
                at -= len(piece)
                length = len(piece)
        return path

    def __missing__(self, word: str) -> bytes:
        marked, machine = word.replace(" ", MARK), self.machine
        # A pair of characters that no piece holds is a border in every path.
        borders = [i for i in range(1, len(marked)) if marked[i - 1:i + 1] not in machine.neighbours]
        if borders:
            packed = b"".join(self[word[start:end]] for start, end in zip([0, *borders], [*borders, len(word)]))
        else:
            ids: list[int] = []
            for piece in self._path(marked):
                found = machine.ids.get(piece)
                ids += [found] if found is not None else [machine.byte_ids[b] for b in piece.encode()]
            packed = np.array(ids, dtype="<u4").tobytes()
        if len(self.apart) > MOST_WORDS:
            self.apart.clear()
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        if text and self.machine.prefixed:
            text = " " + text
        return b"".join(map(self.__getitem__, _WORD.findall(text)))

    def decode(self, ids: bytes) -> str:
        data = b"".join(map(self.machine.output.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))
        return data[data[:1] == b" " and self.machine.prefixed:].decode("utf-8", "replace")


def encode(docs: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL) -> DataFrame:
    """doc_id and ids (array<int>) of every document, with no special ids.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty
    texts have no ids. Rows that repeat an id are each encoded.
    """
    encoder = once_per_worker(docs.sparkSession, lambda: Encoder(compile_model(tokenizer_file(tokenizer_dir, model))))

    def run(batches):
        words = encoder()
        for batch in batches:
            packed = [words.encode(text) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), values)],
                                             ["doc_id", "ids"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
            .mapInArrow(run, "doc_id long, ids array<int>"))


def decode(rows: DataFrame, tokenizer_dir: str | None = None, model: str = MODEL) -> DataFrame:
    """doc_id and text of rows of (doc_id, ids); a null list decodes to the empty text."""
    encoder = once_per_worker(rows.sparkSession, lambda: Encoder(compile_model(tokenizer_file(tokenizer_dir, model))))

    def run(batches):
        words = encoder()
        for batch in batches:
            texts = [words.decode(np.array(ids.as_py() or [], dtype="<u4").tobytes()) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
