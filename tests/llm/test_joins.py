"""Lexical search, the n-gram join and token alignment against plain versions of themselves."""

from __future__ import annotations

import math
import random
import re
import sys
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import alignment, jaccard, lexical

#: Made-up texts: odd marks, several scripts, the names of special tokens, blanks of all kinds.
ODD = [None, "", " ", "\n", "a ", "A  b\tc\r\n d", "<|endoftext|> </s><0x0A>", "▁mark", "naïve Straße 東京 …", "x" * 5000,
       "one\r two);\r\n", "\x00\x1c !\x1c"]


def _documents(spark, texts):
    return spark.createDataFrame([(i, text, "clash", i) for i, text in enumerate(texts)],
                                 "doc_id long, text string, node string, n long")


def _variants(seed: int) -> list[str]:
    """Made-up texts in groups of edited copies."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(50):
        base = [pick.choice(words) for _ in range(pick.choice([1, 3, 5, 8, 30, 120]))]
        for _ in range(pick.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, len(base) // 40])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
    return texts


def _groups(texts, words=5, percent=80):
    """(number of n-grams, smallest linked place) of every text, by counting what each two share."""
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(sets)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, grams in enumerate(sets):
        shared = Counter(other for gram in grams for other in holders[gram])
        for other, n in shared.items():
            if 100 * n >= percent * (len(grams) + len(sets[other]) - n):
                low, high = sorted((top(i), top(other)))
                root[high] = low
        for gram in grams:
            holders[gram].append(i)
    return [(i, len(grams), top(i)) for i, grams in enumerate(sets)]


@pytest.mark.parametrize("block", [4096, 5])
def test_similar_documents_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    texts = _variants(block) + [None, "", " \n", "A b", "a B"]
    got = sorted(tuple(r) for r in jaccard.similar_documents(_documents(spark, texts)).collect())
    assert got == _groups(texts)
    assert len({group for _, _, group in got}) < len(texts) - 20


def test_near_copies_join_by_few_pairs(spark, monkeypatch):
    groups = np.arange(60)
    one, other = np.nonzero((groups[:, None] % 2 == groups % 2) & (groups[:, None] != groups))  # all pairs of two halves
    root = groups.copy()
    chosen = jaccard.joining(one, other, root)
    assert len(chosen) == 58 and root.tolist() == (groups % 2).tolist()
    assert len(jaccard.joining(one, other, root)) == 0

    monkeypatch.setattr(jaccard, "QUERIES", 3)  # groups that joined for some queries are left out for the next
    texts = _variants(8)
    assert sorted(tuple(r) for r in jaccard.similar_documents(_documents(spark, texts)).collect()) == _groups(texts)


def test_a_set_meets_one_hub(spark):
    texts = spark.createDataFrame(list(enumerate(_variants(8))), "node long, text string").dropDuplicates(["text"])
    atoms = jaccard._atoms(jaccard._whole_sets(texts, 5)).withColumn("group", F.col("node")).withColumn("asks", F.lit(True))
    found = [r.a for r in jaccard._alike(atoms, 80, True).collect()]
    assert len(found) == len(set(found)) == 13  # however many places two copies have in common


def test_similar_documents_of_nothing(spark):
    assert jaccard.similar_documents(_documents(spark, ["a"]).where("doc_id < 0")).count() == 0


def _plain_search(texts, items, k):
    split = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    terms = lambda text: Counter(split.findall((text or "").translate(lower)))
    docs = [(i, terms(text)) for i, text in enumerate(texts) if terms(text)]
    count, total = len(docs), sum(sum(found.values()) for _, found in docs)
    holders = Counter(term for _, found in docs for term in found)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, found in docs:
            m = 25 + 75 * sum(found.values()) * count // total
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * found[term] // (1000 * found[term] + 8 * m)) for term, n in terms(text).items() if found[term])
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return rows


def test_best_documents_equal_plain_search(spark, monkeypatch):
    monkeypatch.setattr(lexical, "CELLS", 1 << 12)
    monkeypatch.setattr(lexical, "ITEMS", 12)
    texts = _variants(3) + ODD + ["Straße", "straße naïve"]
    items = [(i, texts[i * 5]) for i in range(30)] + [(90, "naïve STRASSE straße"), (91, None), (92, "?"), (93, "nowhere")]
    got = lexical.best_documents(_documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(tuple(r) for r in got.collect()) == _plain_search(texts, items, 7)


def test_dual_tree_leaves_pairs_out():
    draw = np.random.default_rng(1)
    documents = draw.integers(0, 9, (2000, 60)) * (draw.random((2000, 60)) < 0.05) * np.repeat(np.eye(4), [500] * 4, 0).repeat(15, 1)
    items = np.repeat(np.eye(4), 10, 0).repeat(15, 1) * (draw.random((40, 60)) < 0.3)
    best = lexical.Best(40, 3)
    scored = sum(lexical.search_block(lexical._levels(items), list(range(start, start + 250)), documents[start:start + 250], best)
                 for start in range(0, 2000, 250))
    exact = items @ documents.T
    for item, found in enumerate(best.found):
        order = sorted((-score, i) for i, score in enumerate(exact[item].tolist()) if score > 0)[:3]
        assert [(score, i) for score, _, i in found] == order
    assert scored < 40 * 2000 / 2


def test_ranks_count_smaller_values():
    draw = random.Random(4)
    for _ in range(300):
        short, long = (sorted(draw.sample(range(200), draw.randrange(60))) for _ in range(2))
        assert alignment.ranks(short, long) == [sum(v < x for v in long) for x in short]


def test_remembered_words_are_bounded_by_their_memory(monkeypatch):
    known = alignment.Words(alignment.Tokenizers())
    for i in range(500):  # many short texts
        known.places(f"lot{i} 部{i}")
    assert known.bytes > sum(map(sys.getsizeof, [*known, *known.groups]))
    known.trim()
    assert len(known) == 1000
    monkeypatch.setattr(alignment, "MOST_BYTES", known.bytes - 1)
    known.trim()
    assert not known and not known.groups and not known.bytes


def test_alignment_equals_whole_texts(spark):
    texts = _variants(9)[:40] + ODD + ["don't stop; it's 12:30"]
    docs = _documents(spark, texts)
    known = alignment.Tokenizers()
    links, expected = Counter(), {}
    for i, text in enumerate(texts):
        a, b = known.tokens(" " + text) or ([], []) if text else ([], [])
        a_ends, b_ends = ([*accumulate(len(size[t]) for t in side)] for size, side in ((known.a_bytes, a), (known.b_bytes, b)))
        expected[i] = a, b, [(a_ends.index(end), b_ends.index(end)) for end in sorted({*a_ends} & {*b_ends})]
        links.update((a[x], b[y]) for x, y in expected[i][2])
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    rows = {r.doc_id: r for r in alignment.alignment_report(docs).collect()}
    whole = {r.doc_id: r for r in alignment.aligned_tokens(docs).collect()}
    for i, (a, b, common) in expected.items():
        used = [(a[x], b[y]) for x, y in common]
        assert tuple(rows[i])[1:7] == (len(a), len(b), len(common), len(common), sum(links[p] == most[p[1]] for p in used),
                                       sum(links[p] for p in used)), texts[i]
        assert (whole[i].a_ids, whole[i].b_ids, [(c.a - 1, c.b - 1) for c in whole[i].cuts]) == (a, b, common)
        assert (rows[i].groups_sha256 == "") == (not a)
        short, long = (b, a) if whole[i].b_drives else (a, b)
        sizes = (known.b_bytes, known.a_bytes) if whole[i].b_drives else (known.a_bytes, known.b_bytes)
        starts = lambda side, size: [*accumulate((len(size[t]) for t in side), initial=0)]
        ours, theirs = starts(short, sizes[0]), starts(long, sizes[1])
        assert [(o.first, o.after) for o in whole[i].overlaps] == [
            (min(touched), max(touched) + 1) for x in range(len(short))
            for touched in [[y for y in range(len(long)) if theirs[y] < ours[x + 1] and ours[x] < theirs[y + 1]]]]
