"""Abusive documents, found through misspelled terms and judged by their context.

The lexicon is learned from labelled documents: word stems that are common in
toxic documents, in varied surroundings, and rare elsewhere. A Levenshtein
automaton runs over the lexicon's trie, so one walk over a word finds every
entry within an edit. Each hit is weighed by what stands around it: quotation
marks and reporting verbs, or words that address someone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from souk.llm import trees
from souk.llm.common import held_out, labelled_documents, staged, whole_text
from souk.session import brief_shuffles

TREES, DEPTH = 15, 3
#: Stems are this many characters long.
SHORTEST, LONGEST = 4, 14
#: A stem must be in this many toxic documents, after this many different words, and this much likelier there.
LEAST_DOCUMENTS, LEAST_SURROUNDINGS, LEAST_RATIO = 5, 4, 20.0
#: Of many toxic documents, a stem must be in this share; so many different words before it are varied enough however common it is.
LEAST_SHARE, VARIED = 0.004, 150
#: Entries shorter than this must be spelled right.
FUZZY_FROM = 5
#: Words whose stems a task remembers.
MOST_WORDS = 1 << 18
#: Characters on each side of a hit that decide its context.
WINDOW = 60

_WORD = re.compile(r"[^\W_]+")
_REPORTED = re.compile(r"\b(said|says|wrote|called|quoted?|sagte|schrieb|nannte|dijo|escribió|llamó|dit|écrit|appelé)\b")
_ADDRESSED = re.compile(r"\b(you|your|you're|u|du|dich|dein\w*|ihr|tú|tu|te|vous|toi|usted)\b")
_QUOTES = "\"“”„«»"


class Trie:
    """The lexicon by characters; ``strength`` is set where an entry ends."""

    def __init__(self):
        self.next: dict[str, Trie] = {}
        self.strength = 0.0
        self.length = 0

    def add(self, entry: str, strength: float) -> None:
        node = self
        for char in entry:
            node = node.next.setdefault(char, Trie())
        node.strength, node.length = strength, len(entry)


class Automaton(dict):
    """A state of the Levenshtein automaton on the trie: nodes reached, each with the edits spent.

    Maps a character to the next state, which is worked out on first use. ``begun``
    is the strength of an entry that ends here after an edit, its last letter right.
    """

    def __init__(self, nodes: dict[Trie, int], known: dict, begun: float = 0.0):
        super().__init__()
        reached = dict(nodes)
        for node, edits in nodes.items():
            if not edits:  # a letter of the entry left out
                for child in node.next.values():
                    reached.setdefault(child, 1)
        self.nodes, self.known, self.begun = reached, known, begun
        self.stem = max((n.strength for n, e in reached.items() if not e), default=0.0)
        self.near = max((n.strength for n, e in reached.items() if e and n.length >= FUZZY_FROM), default=0.0)

    def __missing__(self, char: str) -> "Automaton":
        reached: dict[Trie, int] = {}
        for node, edits in self.nodes.items():
            if char in node.next:
                reached[node.next[char]] = min(edits, reached.get(node.next[char], 1))
            if not edits:
                reached.setdefault(node, 1)  # a letter too many
                for child in node.next.values():
                    reached.setdefault(child, 1)  # another letter
        begun = max((node.next[char].strength for node, edits in self.nodes.items()
                     if edits and char in node.next and node.next[char].length >= FUZZY_FROM), default=0.0)
        key = begun, frozenset((id(n), e) for n, e in reached.items())
        if key not in self.known:
            self.known[key] = Automaton(reached, self.known, begun)
        self[char] = self.known[key]
        return self[char]

    def match(self, word: str) -> tuple[float, float]:
        """Strength of an entry that the word begins with, and of one that the word misses by an edit."""
        return self.find(word)[:2]

    def find(self, word: str) -> tuple[float, float, float]:
        """The same two, and without them the strength of an entry that the word's beginning misses by an edit."""
        state, begun = self, 0.0
        for char in word:
            state = state[char]
            if state.stem:
                return state.stem, 0.0, 0.0
            if not state.nodes:
                return 0.0, 0.0, begun
            begun = max(begun, state.begun)
        return 0.0, state.near, 0.0 if state.near else begun


def automaton(lexicon: dict[str, float]) -> Automaton:
    root = Trie()
    for entry, strength in lexicon.items():
        root.add(entry, strength)
    return Automaton({root: 0}, {})


def context(text: str, start: int, end: int) -> tuple[bool, bool]:
    """Whether the words around a hit quote it, and whether they address someone."""
    before, after = text[max(0, start - WINDOW):start], text[end:end + WINDOW]
    quoted = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
    return quoted or bool(_REPORTED.search(before)), bool(_ADDRESSED.search(before) or _ADDRESSED.search(after))


def features(text: str, start: Automaton) -> list[float]:
    """Counts and strengths of a text's hits by spelling and context; all 0 without a hit."""
    text = text.lower()
    words = _WORD.findall(text)
    hits = {w: m for w in set(words) if any(m := start.find(w))}
    out = np.zeros(11)
    if hits:
        for found in _WORD.finditer(text):
            if found[0] in hits:
                exact, near, begun = hits[found[0]]
                quoted, addressed = context(text, *found.span())
                if begun:  # weaker evidence, with features of its own
                    out[9] += not quoted
                    out[10] = max(out[10], 0.0 if quoted else begun)
                    continue
                at = 6 if quoted else 0 if exact else 3
                out[at] += 1
                out[at + 1] = max(out[at + 1], exact or near)
                out[2] += addressed and not quoted
        out[5] = sum(1 for exact, *_ in hits.values() if exact)
        out[8] = 1000 * (out[0] + out[3]) / len(words)
    return out.tolist()


class Model(NamedTuple):
    lexicon: dict[str, float]
    judge: trees.Trees | None


def _stems(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)]


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Stems and their strength, the logarithm of how much likelier a toxic document has them.

    ``sample`` has text and label, each text once. A stem must follow several
    different words, so that passages copied between documents teach nothing.
    """
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1.0, 0), sizes.get(0.0, 0)
    if not toxic or not clean:
        return {}

    def holders(label: float, only: set[str] | None = None) -> dict[str, int]:
        """How many documents with this label have a stem: of those in ``only``, or of all that enough documents have."""
        def count(batches):
            known: dict[str, list[str]] = {}
            for batch in batches:
                seen: Counter = Counter()
                for text in batch["text"]:
                    words = set(_WORD.findall(text.lower()))
                    for word in words:
                        if word not in known:
                            known[word] = [s for s in _stems(word) if only is None or s in only]
                    seen.update({s for w in words for s in known[w]})
                    if len(known) > MOST_WORDS:
                        known.clear()
                yield pd.DataFrame(seen.items(), columns=["stem", "holders"])

        found = (sample.where(F.col("label") == label).select("text").mapInPandas(count, "stem string, holders long")
                 .groupBy("stem").agg(F.sum("holders").alias("holders")))
        return dict(found.where(F.col("holders") >= (max(LEAST_DOCUMENTS, LEAST_SHARE * toxic) if only is None else 1)).collect())

    common = holders(1.0)
    elsewhere = holders(0.0, set(common))
    ratio = {stem: (n / toxic) / ((elsewhere.get(stem, 0) + 0.5) / clean) for stem, n in common.items()}
    candidates = {stem: (n, ratio[stem]) for stem, n in common.items() if ratio[stem] >= LEAST_RATIO}
    # Of a stem and its continuations keep the longest that still covers nearly all of its documents.
    chosen = set()
    for stem in candidates:
        if stem[:-1] not in candidates:
            while longer := [c for c in candidates if len(c) == len(stem) + 1 and c.startswith(stem)
                             and candidates[c][0] >= 0.9 * candidates[stem][0]]:
                stem = longer[0]
            chosen.add(stem)

    def surroundings(batches):
        for batch in batches:
            found = set()
            for text in batch["text"]:
                words = _WORD.findall(text.lower())
                found |= {(s, before) for before, word in zip([""] + words, words) for s in _stems(word) if s in chosen}
            yield pd.DataFrame(sorted(found), columns=["stem", "before"])

    varied = (sample.where("label = 1").select("text").mapInPandas(surroundings, "stem string, before string")
              .distinct().groupBy("stem").count().collect())
    return {stem: float(np.log(candidates[stem][1])) for stem, n in varied
            if n >= max(LEAST_SURROUNDINGS, min(VARIED, 0.5 * candidates[stem][0]))}


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """(text, label, toxic, clean): each different labelled text once, with the numbers of its documents of either label.

    A text with both labels counts as toxic. Labels meet digests of the texts, so that each text moves only once.
    """
    digest = F.md5(whole_text().cast("binary"))
    known = (labelled_documents(docs.select("doc_id", digest.alias("text")), labels, target).groupBy(F.col("text").alias("digest"))
             .agg(F.max("label").alias("label"), F.count_if(F.col("label") == 1).cast("int").alias("toxic"),
                  F.count_if(F.col("label") == 0).cast("int").alias("clean")))
    texts = docs.where(~held_out()).select(digest.alias("digest"), whole_text().alias("text")).dropDuplicates(["digest"])
    return texts.join(known, "digest").drop("digest")


def train(docs: DataFrame, labels: DataFrame, target: str = "toxic") -> Model:
    """Lexicon and judge from all labelled documents that are not held out."""
    with brief_shuffles(docs.sparkSession):
        sample = staged(labelled_texts(docs, labels, target), "toxicity-sample")
    lexicon = learn_lexicon(sample)
    if not lexicon:
        return Model({}, None)

    @pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start = automaton(lexicon)
        for texts in batches:
            yield texts.map(lambda text: features(text, start))

    measured = staged(sample.select(measure("text").alias("features"), "toxic", "clean"), "toxicity-features").coalesce(32)
    # The judge learns from documents: a text counts as often as it has a label.
    every = F.concat(F.array_repeat(F.lit(1.0), F.col("toxic")), F.array_repeat(F.lit(0.0), F.col("clean")))
    return Model(lexicon, trees.train(measured.select("features", F.explode(every).alias("label")), TREES, DEPTH))


def toxicity_score(model: Model, text: str | Column = "text") -> Column:
    """Probability that a text is toxic; 0 for every text where nothing could be learned."""
    @pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        start = automaton(model.lexicon)
        for texts in batches:
            if model.judge is None:
                yield pd.Series(0.0, index=texts.index)
            else:
                rows = np.array([features(text, start) for text in texts]).reshape(len(texts), -1)
                yield pd.Series(trees.probability(model.judge, rows), index=texts.index)

    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, in one pass over the texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic; other columns are
    ignored. Null texts count as empty. Rows that repeat an id are each scored.
    Labels without an id or value are ignored; of contradicting labels the
    highest counts. Held-out documents never teach the model.
    """
    model = train(docs, labels)
    return (docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        toxicity_score(model, whole_text()).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with their columns as they were."""
    return docs.where(toxicity_score(train(docs, labels), whole_text()) < threshold)
