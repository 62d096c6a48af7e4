"""A text encoder learned from the marketplace's own listings.

Words used in like contexts get like vectors, so that two listings can be close
without a common word. The encoder holds the leading directions of the corpus'
TF-IDF matrix, found by randomised subspace iteration: each step multiplies the
matrix and its transpose with a thin block of vectors in parallel tasks. Words
are hashed to a fixed number of features, which bounds what tasks and driver hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root

FEATURES, DIMENSIONS = 1 << 15, 64
#: Directions followed beyond those kept, products of the iteration, and texts multiplied at a time.
SPARE, STEPS, TEXTS = 16, 4, 512


def _features(corpus: DataFrame, *kept: str) -> DataFrame:
    """(item_id, features) with the feature of each word, and the columns ``kept``; case and white space make no difference."""
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return corpus.select("item_id", F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(FEATURES)).cast("int")).alias("features"), *kept)


def _texts(batch: pa.RecordBatch):
    """(first row, row of each word, its feature) for a few texts at a time."""
    for start in range(0, len(batch), TEXTS):
        lists = batch.column("features").slice(start, TEXTS)
        yield start, np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy()), lists.flatten().to_numpy()


def _summed(place: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``rows`` by place."""
    out = np.zeros((size, rows.shape[1]))
    if len(place):
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=-1))
        out[place[order][first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


def _product(features: DataFrame, idf: np.ndarray, block: np.ndarray) -> np.ndarray:
    """Transpose of the TF-IDF matrix times the matrix times ``block``; texts have length one."""
    shared = features.sparkSession.sparkContext.broadcast((idf, block))

    def run(batches):
        idf, block = shared.value
        total = np.zeros(block.shape)
        for batch in batches:
            for _, row, word in _texts(batch):
                pairs, count = np.unique(row * FEATURES + word, return_counts=True)
                row, word = pairs // FEATURES, pairs % FEATURES
                value = count * idf[word]
                value = value / np.sqrt(np.bincount(row, weights=value ** 2, minlength=1))[row]
                texts = _summed(row, value[:, None] * block[word], TEXTS)
                total += _summed(word, value[:, None] * texts[row], FEATURES)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], ["feature", "part"])

    parts = features.mapInArrow(run, "feature long, part array<double>")
    rows = parts.groupBy("feature").agg(vector_to_array(Summarizer.sum(array_to_vector("part"))).alias("part")).collect()
    out = np.zeros(block.shape)
    for feature, part in rows:
        out[feature] = part
    return out


def train_encoder(corpus: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Learn from ``corpus.text``: (feature, vector array<float>), at most FEATURES rows. Save it to encode new texts later."""
    spark = corpus.sparkSession
    checkpoint_root(spark)  # names the shared folder, or says that none is set
    features = _features(corpus).checkpoint()
    count = features.count()
    found = features.select(F.explode(F.array_distinct("features")).alias("feature")).groupBy("feature").count().collect()
    idf = np.zeros(FEATURES)
    for feature, texts in found:
        idf[feature] = np.log((1 + count) / (1 + texts)) + 1
    used = np.flatnonzero(idf)
    width = min(dimensions + SPARE, max(len(used), 1))
    block = np.random.default_rng(7).normal(size=(FEATURES, width)) * (idf > 0)[:, None]
    for _ in range(STEPS):
        block = np.linalg.qr(block)[0]
        product = _product(features, idf, block)
        block, basis = product, block
    strength, turn = np.linalg.eigh((basis.T @ block + block.T @ basis) / 2)
    best = np.argsort(-strength)[:dimensions]
    vectors = np.zeros((FEATURES, dimensions))
    vectors[:, :len(best)] = idf[:, None] * (basis @ turn[:, best]) * np.sqrt(np.maximum(strength[best], 0))
    rows = [(int(feature), vectors[feature].tolist()) for feature in used]
    return spark.createDataFrame(rows, "feature int, vector array<float>")


def encode_texts(corpus: DataFrame, encoder: DataFrame, *kept: str) -> DataFrame:
    """(item_id, embedding) of unit length, and the columns ``kept``; texts without a known word share one fixed vector."""
    rows = encoder.collect()
    vectors = np.zeros((FEATURES, len(rows[0].vector) if rows else DIMENSIONS))
    for feature, vector in rows:
        vectors[feature] = vector
    shared = corpus.sparkSession.sparkContext.broadcast(vectors)

    def run(batches):
        vectors = shared.value
        for batch in batches:
            found = np.zeros((len(batch), vectors.shape[1]))
            for start, row, word in _texts(batch):
                part = found[start:start + TEXTS]
                part += _summed(row, vectors[word], len(part))
            length = np.linalg.norm(found, axis=1)
            found[length < 1e-9] = np.eye(1, vectors.shape[1])
            found /= np.where(length < 1e-9, 1, length)[:, None]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(list(found.astype(np.float32)), pa.list_(pa.float32())),
                                              *map(batch.column, kept)], ["item_id", "embedding", *kept])

    schema = ["item_id long", "embedding array<float>", *(f"`{name}` {corpus.schema[name].dataType.simpleString()}" for name in kept)]
    return _features(corpus, *kept).mapInArrow(run, ", ".join(schema))


def category_hits(known: DataFrame, unseen: DataFrame) -> DataFrame:
    """(listings, nearest_own): how many unseen listings lie nearest to the mean of their own category.

    Both have category and embedding; ``known`` gives the means.
    """
    vector = array_to_vector(F.col("embedding").cast("array<double>"))
    means = known.where("category is not null").groupBy("category").agg(vector_to_array(Summarizer.mean(vector)).alias("mean"))
    # One row for the categories of the menu, which every listing with a category meets.
    every = means.agg(F.collect_list(F.struct("category", "mean")).alias("means")).withColumn("named", F.lit(True))
    dot = lambda mean: F.aggregate(F.zip_with("embedding", mean, lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    nearest = F.array_max(F.transform("means", lambda m: F.struct(dot(m["mean"]).alias("near"), m["category"].alias("category"))))
    return (unseen.withColumn("named", F.col("category").isNotNull()).join(F.broadcast(every), "named").select((nearest["category"] == F.col("category")).alias("own"))
            .agg(F.count("*").alias("listings"), F.count_if("own").alias("nearest_own")))
