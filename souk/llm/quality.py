"""Document quality by histogram gradient-boosted trees over document statistics.

Each text is read and measured once. Spark trains the trees on the statistics of all labelled documents; flattened into
arrays, they score each Arrow batch of statistics with a few numpy steps per tree level.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from souk.llm import trees
from souk.llm.common import held_out, staged, whole_text, with_labels

TREES, DEPTH = 25, 4

_LOWER = bytes(range(97, 123))
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\x0b\x0c\r"
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'-")
_PLAIN_WORD = re.compile(r"[^\W\d_]+[.,;:!?]?")


def statistics(text: str) -> list[float]:
    """Shares and ratios that describe a text of any length; all are 0 for an empty text."""
    data = text.encode("utf-8", "replace")
    size = max(len(data), 1)
    count = lambda chars: (len(data) - len(data.translate(None, chars))) / size
    words = text.split()
    total = max(len(words), 1)
    seen = Counter(words)
    lines = [line for line in text.split("\n") if line.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [float(np.log1p(len(words))), len(text) / total, count(_LOWER), count(_UPPER), count(_DIGITS), count(_SPACE),
            count(_MARKS), len(seen) / total, max(seen.values(), default=0) / total, pairs / max(len(words) - 1, 1),
            len(set(lines)) / max(len(lines), 1), total / max(len(lines), 1),
            sum(n for word, n in seen.items() if not _PLAIN_WORD.fullmatch(word)) / total,
            sum(n for word, n in seen.items() if len(word) == 1) / total]


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, features): the statistics of every document's whole text."""
    return docs.select("doc_id", F.udf(statistics, "array<double>", useArrow=True)(whole_text()).alias("features"))


def train(rows: DataFrame, labels: DataFrame, target: str = "quality") -> trees.Trees | None:
    """Trees that tell label 1 from 0 by the features of ``rows``, or None when the labelled rows do not hold both."""
    sample = staged(with_labels(rows, labels, target).select("features", "label"), "quality-labels").coalesce(32)
    if sample.select("label").distinct().count() < 2:
        return None
    return trees.train(sample, TREES, DEPTH)


def quality_score(model: trees.Trees | None, features: str | Column = "features") -> Column:
    """Probability that a text with these statistics has label 1; 0.5 for every text without a model."""
    @pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        if model is None or rows.empty:
            return pd.Series(0.5, index=rows.index)
        return pd.Series(trees.probability(model, np.vstack(rows)), index=rows.index)

    return score(features)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score and predicted for every document, in one pass over the texts.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality; other columns
    are ignored. Null texts count as empty and are scored like any other. Rows
    that repeat an id are each scored. Labels without an id or value are
    ignored; of contradicting labels the highest counts. Held-out documents,
    and those with a null id, never teach the model.
    """
    rows = staged(measured(docs), "quality-features")
    return (rows.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"),
                        quality_score(train(rows, labels)).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
