"""Boosted trees trained by Spark, flattened into plain arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.session import new_work_dir


class Trees(NamedTuple):
    """All nodes of all trees in one table; a leaf is its own child on both sides."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


def train(rows: DataFrame, trees: int, depth: int, bins: int = 64) -> Trees:
    """Boost ``trees`` trees on rows of (features array<double>, label 0.0 or 1.0).

    A column weight, if there is one, says how many examples a row stands for. Spark's
    trainer splits on histograms of ``bins`` buckets per feature.
    """
    spark = rows.sparkSession
    trainer = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=bins, stepSize=0.2, minInstancesPerNode=5, seed=7)
    columns = [array_to_vector("features").alias("features"), "label"]
    if "weight" in rows.columns:
        total = rows.agg(F.sum("weight")).first()[0]
        trainer.setWeightCol("weight").setMinInstancesPerNode(1).setMinWeightFractionPerNode(min(0.49, 5 / total))
        columns.append("weight")
    model = trainer.fit(rows.select(*columns))
    path = f"{new_work_dir(spark, 'trees')}/model"
    model.write().save(path)
    weight = spark.read.parquet(f"{path}/treesMetadata").toDF("treeID", "metadata", "weight").drop("metadata")
    nodes = (spark.read.parquet(f"{path}/data").join(F.broadcast(weight), "treeID")
             .select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.split.featureIndex",
                     F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
                     (F.col("nodeData.prediction") * F.col("weight")).alias("value"))
             .toPandas().sort_values(["treeID", "id"]).reset_index(drop=True))
    start = nodes.groupby("treeID")["id"].transform("size").groupby(nodes["treeID"]).first().cumsum().shift(fill_value=0)
    base = nodes["treeID"].map(start).to_numpy()
    leaf = (nodes["leftChild"] < 0).to_numpy()
    own = np.arange(len(nodes))
    return Trees(start.to_numpy(), np.where(leaf, 0, nodes["featureIndex"]), np.where(leaf, 0.0, nodes["threshold"]),
                 np.where(leaf, own, base + nodes["leftChild"]), np.where(leaf, own, base + nodes["rightChild"]),
                 nodes["value"].to_numpy())


def probability(trees: Trees, features: np.ndarray) -> np.ndarray:
    """Walk every row down every tree at once; the probability of label 1."""
    if not len(features):
        return np.zeros(0)
    at = np.repeat(trees.roots[None, :], len(features), axis=0)
    row = np.arange(len(features))[:, None]
    while True:
        below = np.where(features[row, trees.feature[at]] <= trees.threshold[at], trees.left[at], trees.right[at])
        if (below == at).all():
            return 1 / (1 + np.exp(-2 * trees.value[at].sum(axis=1)))
        at = below


def probability_sql(trees: Trees, features: list[str]) -> str:
    """The same probability as one SQL expression; ``features`` names each feature's own expression."""
    def node(at: int) -> str:
        if trees.left[at] == at:
            return repr(float(trees.value[at])) + "D"
        return (f"if({features[trees.feature[at]]} <= {float(trees.threshold[at])!r}D, "
                f"{node(trees.left[at])}, {node(trees.right[at])})")

    return f"1 / (1 + exp(-2 * ({' + '.join(node(root) for root in trees.roots)})))"
