"""Helpers shared by the document operators: staged tables, labelled samples, kept rows."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from souk.session import new_work_dir

T = TypeVar("T")


def tokenizer_file(folder: str | None, name: str) -> str:
    """Path of a tokenizer file; without a folder, TOKENIZER_DIR names it where the code runs."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from stored files: nothing is computed twice, and a
    lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text"):
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def held_out(doc_id="doc_id"):
    """Whether a document's labels are kept for measuring: a fifth of the ids, by checksum."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def with_labels(rows: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """The rows of all labelled documents that are not held out, with a column label (double)."""
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out())
             .groupBy("doc_id").agg(F.max(target).cast("double").alias("label")))
    return rows.join(known, "doc_id")


def labelled_documents(docs: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """(doc_id, text, label double) of all labelled documents that are not held out."""
    return with_labels(docs.select("doc_id", whole_text().alias("text")), labels, target)


def row_key(docs: DataFrame, text: str = "text"):
    """Columns that tell documents apart even where an id repeats: the id and a hash of the text."""
    return [F.col("doc_id").alias("_id"), F.xxhash64(text).alias("_hash")]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (_id, _hash), one row for each name, columns as they were."""
    keyed = docs.select(F.struct("*").alias("_row"), *row_key(docs))
    mark = kept.select(F.col("_id").alias("_kept_id"), F.col("_hash").alias("_kept_hash"))
    matched = keyed.join(mark, F.col("_id").eqNullSafe(F.col("_kept_id")) & (F.col("_hash") == F.col("_kept_hash")),
                         "left_semi")
    one = Window.partitionBy("_id", "_hash").orderBy("_id", "_hash")
    return matched.withColumn("_copy", F.row_number().over(one)).where("_copy = 1").select("_row.*")


def once_per_worker(spark: SparkSession, make: Callable[[], T]) -> Callable[[], T]:
    """A function for tasks that returns ``make()``, called once in each Python worker.

    A worker holds on to its copy of a broadcast value from task to task, so
    what is put into a broadcast dictionary there stays: vocabularies are loaded
    and words looked up once, not in every task.
    """
    held = spark.sparkContext.broadcast({})

    def get() -> T:
        if "made" not in held.value:
            held.value["made"] = make()
        return held.value["made"]

    return get
