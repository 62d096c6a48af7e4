"""The learned text encoder: related words, stable texts, saved encoders, unseen listings."""

from __future__ import annotations

import random

import numpy as np

from souk.operators import encoder


def test_words_of_one_context_are_related(spark, tmp_path):
    # Made-up texts: two groups with a hundred words of their own, ten random ones in each text.
    draw = random.Random(3)
    texts = [[f"{'ab'[i % 2]}{draw.randrange(100)}" for _ in range(10)] for i in range(2000)]
    corpus = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "item_id long, text string")
    encoder.train_encoder(corpus).write.parquet(str(tmp_path / "encoder"))
    saved = spark.read.parquet(str(tmp_path / "encoder"))
    vectors = np.array([r.embedding for r in encoder.encode_texts(corpus, saved).orderBy("item_id").collect()])
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1, atol=1e-4)
    near = vectors @ vectors.T
    apart = [(i, j) for i in range(0, 400) for j in range(i + 1, 400) if not {*texts[i]} & {*texts[j]}]
    same = np.mean([near[i, j] for i, j in apart if i % 2 == j % 2])
    assert same > np.mean([near[i, j] for i, j in apart if i % 2 != j % 2]) + 0.2

    odd = spark.createDataFrame([(0, "a1  B2\tb3"), (1, "A1 b2 b3"), (2, None), (3, "unknown!")], "item_id long, text string")
    one, other, none, unknown = (np.array(r.embedding) for r in encoder.encode_texts(odd, saved).orderBy("item_id").collect())
    assert np.allclose(one, other, atol=1e-4)
    assert np.allclose(none, unknown) and np.isclose(np.linalg.norm(none), 1)
