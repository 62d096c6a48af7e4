"""Alignment of two tokenizers' tokens: where both end, and which tokens overlap.

The texts' byte offsets at which tokens end are two sorted lists. The shorter
one drives an exponential and then binary search into the longer one. Offsets
found in both cut the tokens into groups; the ranks of the others tell which
tokens of the longer list each token of the shorter one overlaps.

Neither vocabulary has a token across the border between a word and the blank
or line break after it, so a text's alignment is that of its words in a row.
Words repeat: each is tokenized and aligned once and then looked up.
"""

from __future__ import annotations

import hashlib
import re
import sys
from array import array
from bisect import bisect_left
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.common import once_per_worker, staged, tokenizer_file
from souk.llm.tokens import _byte_letters

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MARK = "▁"
#: White space, which in Unicode has nothing from 1C to 1F, and all else.
_BLANK, _INK = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A blank and letters of Latin-1.
_LETTERS = re.compile(r" [A-Za-zÀ-ÖØ-öø-ÿ]+")
#: A word with the white space before it; it ends before a blank or line break, but not at rarer white space.
_WORD = re.compile(rf"{_BLANK}*{_INK}+(?:(?![ \n]){_BLANK}+{_INK}*)*|{_BLANK}+")
#: Memory that the words of a worker may take before it forgets them, and what one takes beside its two strings.
MOST_BYTES, WORD_BYTES = 3 << 26, 160
#: Words of texts put out at a time.
MOST_WORDS = 1 << 17


def ranks(short: list[int], long: list[int]) -> list[int]:
    """For each value of ``short`` the number of smaller values in ``long``; both ascend.

    Each search starts where the last one ended and doubles its step until it
    has gone too far, so close neighbours cost little and a long gap its logarithm.
    """
    found, at, size = [], 0, len(long)
    for value in short:
        step = 1
        while at + step <= size and long[at + step - 1] < value:
            step *= 2
        at = bisect_left(long, value, at + step // 2, min(at + step, size))
        found.append(at)
    return found


class Alignment(NamedTuple):
    """``cuts`` has, for each group, the number of tokens of a and of b up to its end.

    ``ranks`` has, for each token of the shorter list, how many of the longer one end before it does.
    """
    cuts: list[tuple[int, int]]
    ranks: list[int]
    swapped: bool


def align(a_ends: list[int], b_ends: list[int]) -> Alignment:
    """Align two lists of the offsets at which tokens end; no token is empty. ``swapped`` tells that b is the shorter."""
    swapped = len(b_ends) < len(a_ends)
    short, long = (b_ends, a_ends) if swapped else (a_ends, b_ends)
    found = ranks(short, long)
    cuts = [(i, rank + 1) for i, (end, rank) in enumerate(zip(short, found), 1) if rank < len(long) and long[rank] == end]
    return Alignment([(j, i) for i, j in cuts] if swapped else cuts, found, swapped)


def overlaps(found: Alignment) -> list[tuple[int, int]]:
    """For each token of the shorter list the first token of the longer one that shares a byte with it and the first after it."""
    common = {(b if found.swapped else a) - 1 for a, b in found.cuts}
    starts = [0, *(rank + (i in common) for i, rank in enumerate(found.ranks))]
    return [(start, rank + 1) for start, rank in zip(starts, found.ranks)]


class Tokenizers:
    """Both vocabularies, with the bytes that every token stands for."""

    def __init__(self, folder: str | None = None):
        import sentencepiece
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(tokenizer_file(folder, BYTE_LEVEL))
        self.a.encode_special_tokens = True
        self.letters = _byte_letters()
        byte_of = {letter: byte for byte, letter in self.letters.items()}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, at in self.a.get_vocab(with_added_tokens=False).items():
            self.a_bytes[at] = bytes(byte_of.get(c, 0) for c in token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(folder, PIECES))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(at) else piece.replace(MARK, " ").encode()
                        for at, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        # No piece holds a line break, so what follows one is encoded as it is, with no blank put before it.
        self.lead = len(self.b.encode("\n"))

    def tokens(self, word: str) -> tuple[list[int], list[int]] | None:
        """Ids of a word in both vocabularies, or None if their bytes are not those of the word."""
        data = word.encode()
        if _LETTERS.fullmatch(word):  # nothing but the merges applies to these
            a = [token.id for token in self.a.model.tokenize(data.decode("latin-1").translate(self.letters))]
        else:
            a = self.a.encode(word, add_special_tokens=False).ids
        b = self.b.encode_as_ids("\n" + word)[self.lead:]
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return None
        return a, b

    def ends(self, a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
        """Offsets of the bytes at which the tokens of either side end."""
        return list(accumulate(map(self.a_sizes.__getitem__, a))), list(accumulate(map(self.b_sizes.__getitem__, b)))


class Words(dict):
    """Places of aligned words in a table of their tokens of a and of b, groups and links; -1 for a word without tokens."""

    def __init__(self, tokenizers: Tokenizers):
        super().__init__()
        self.tokenizers = tokenizers
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.bytes = 0
        self.groups: list[str] = []
        self.new, self.new_links = array("q"), array("q")
        self.sizes = np.zeros((0, 3), np.int64)
        self.links = np.zeros(0, np.int64)

    def trim(self) -> None:
        """Forget all words if they take more memory than they may; places handed out before are void then."""
        if self.bytes > MOST_BYTES:
            self.forget()

    def __missing__(self, word: str) -> int:
        tokens = self.tokenizers.tokens(word)
        self.bytes += sys.getsizeof(word) + WORD_BYTES
        if tokens is None:
            self[word] = -1
            return -1
        a, b = tokens
        cuts = align(*self.tokenizers.ends(a, b)).cuts
        groups, i, j = [], 0, 0
        for k, m in cuts:
            groups.append(f"{a[i]}|{b[j]}" if k - i == m - j == 1 else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
            self.new_links.append(a[k - 1] << 32 | b[m - 1])
            i, j = k, m
        self.groups.append(";".join(groups))
        self.new.extend((len(a), len(b), len(cuts)))
        self.bytes += sys.getsizeof(self.groups[-1])
        self[word] = len(self.groups) - 1
        return len(self.groups) - 1

    def places(self, text: str | None) -> np.ndarray:
        """Places of a text's words; none if it has no tokens."""
        words = _WORD.findall(" " + text) if text else []
        places = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return places if len(places) and places.min() >= 0 else places[:0]

    def looked_up(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the words at these places, and their links in a row."""
        if self.new:
            self.sizes = np.concatenate([self.sizes, np.array(self.new).reshape(-1, 3)])
            self.links = np.concatenate([self.links, np.array(self.new_links)])
            self.new, self.new_links = array("q"), array("q")
        sizes = self.sizes[places]
        count = sizes[:, 2]
        first = (np.cumsum(self.sizes[:, 2]) - self.sizes[:, 2])[places]
        return sizes, self.links[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]


def aligned_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The aligned tokens of every document: doc_id, a_ids, b_ids, cuts and overlaps.

    ``docs`` has doc_id and text; other columns are ignored. ``a_ids`` are those
    of a blank and the text in the byte-level vocabulary, ``b_ids`` those of the
    text in the SentencePiece one, which adds the blank itself. ``cuts`` has the
    number of tokens of a and b up to each byte where both end. ``overlaps`` has,
    for each token of the side with fewer tokens (b if ``b_drives``), the first
    token of the other side that shares a byte with it and the first after it.
    Texts that are null, empty or not given back by either vocabulary's tokens
    have empty lists. Repeated rows are each aligned; an empty table gives no rows.
    """
    tokenizers = once_per_worker(docs.sparkSession, lambda: Tokenizers(tokenizer_dir))

    def run(batches):
        known = tokenizers()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                a, b = (known.tokens(" " + text) if text else None) or ([], [])
                found = align(*known.ends(a, b))
                pair = lambda rows, names: [dict(zip(names, row)) for row in rows]
                yield pa.RecordBatch.from_pylist(
                    [{"doc_id": doc_id, "a_ids": a, "b_ids": b, "cuts": pair(found.cuts, ("a", "b")),
                      "overlaps": pair(overlaps(found), ("first", "after")), "b_drives": found.swapped}], schema)

    pairs = lambda *names: pa.list_(pa.struct([(name, pa.int32()) for name in names]))
    schema = pa.schema([("doc_id", pa.int64()), ("a_ids", pa.list_(pa.int32())), ("b_ids", pa.list_(pa.int32())),
                        ("cuts", pairs("a", "b")), ("overlaps", pairs("first", "after")), ("b_drives", pa.bool_())])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, a_ids array<int>, b_ids array<int>, cuts array<struct<a: int, b: int>>, "
             "overlaps array<struct<first: int, after: int>>, b_drives boolean")


def linked_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, groups_sha256 and links of every document.

    ``links`` has a number for each pair of tokens that end together, the id of
    a times 2**32 plus that of b.
    """
    words = once_per_worker(docs.sparkSession, lambda: Words(Tokenizers(tokenizer_dir)))

    def run(batches):
        known = words()

        def rows(ids: list, held: list[np.ndarray]) -> pa.RecordBatch:
            places = np.concatenate(held)
            sizes, links = known.looked_up(places)
            # Sums of each text's words are differences of running sums.
            sums = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(sizes, axis=0)])[
                np.cumsum([0, *map(len, held)])]
            digests = [hashlib.sha256(";".join(map(known.groups.__getitem__, p.tolist())).encode()).hexdigest() if len(p)
                       else "" for p in held]
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, np.diff(sums, axis=0).T.copy()), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(sums[:, 2].astype(np.int32)), pa.array(links))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

        for batch in batches:
            ids, held, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc_id)
                held.append(known.places(text.as_py()))
                size += len(held[-1])
                if size > MOST_WORDS:
                    yield rows(ids, held)
                    ids, held, size = [], [], 0
                    known.trim()
            if ids:
                yield rows(ids, held)
                known.trim()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>")


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How well the two vocabularies agree on every document.

    Takes and treats rows as ``aligned_tokens`` does; texts without tokens have
    zeros and an empty digest. Returns doc_id, n_a, n_b, n_groups, n_links (pairs
    of tokens that end together), n_best (links that are their b token's most
    frequent ones over all documents), count_sum (how often the document's links
    occur in all documents) and groups_sha256, the digest of the groups' ids.
    """
    linked = staged(linked_tokens(docs, tokenizer_dir), "aligned")
    # Of two tokens that end together one is the end of the other: there are no more such
    # pairs than the tokens of both vocabularies have bytes, however many texts there are.
    pairs = linked.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    codes, counts = pairs.column("link").to_numpy(), pairs.column("count").to_numpy()
    order = np.argsort(codes)
    codes, counts = codes[order], counts[order]
    b_ids = codes & 0xFFFFFFFF
    most = np.zeros(int(b_ids.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_ids, counts)
    table = docs.sparkSession.sparkContext.broadcast((codes, counts, (counts == most[b_ids]).astype(np.int64)))

    def run(batches):
        codes, counts, best = table.value
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(codes, links.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
            total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values[at])])[ends]), pa.int64())
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "n_a", "n_b", "n_groups")),
                                              pa.array(np.diff(ends), pa.int64()), total(best), total(counts),
                                              batch.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                              "groups_sha256"])

    return linked.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                  "count_sum long, groups_sha256 string")
