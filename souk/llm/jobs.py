"""The document operators over a folder of stored tables, one job for each.

Every job reads all rows and whole texts of its table. Ids and texts come out as
counts, places and digests here; the operators themselves return the real thing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (alignment, credentials, exact_dedup, jaccard, lexical, neighbours, packing, pii, quality, simhash,
                      subwords, token_store, toxicity)
from souk.session import new_work_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_dedup.exact_duplicates(_table(spark, base, "documents")).drop("_hash")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.personal_data(_table(spark, base, "documents"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document; a score of 0.3 or more is good enough to keep."""
    return quality.score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.score_toxicity(_table(spark, base, "documents"), _table(spark, base, "labels"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return (packing.pack(_table(spark, base, "documents")).withColumn("ids_crc32", F.crc32("ids"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents to a token store and read it back: every document's place and checksum."""
    path = new_work_dir(spark, "token-store")
    token_store.write_store(_table(spark, base, "documents"), path)
    return token_store.read_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def leaked_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document; a document is taken as a repository and its source as the owner."""
    return credentials.find_secrets(_table(spark, base, "documents"), repository="doc_id", owner="source")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    return simhash.near_duplicates(_table(spark, base, "documents")).select("doc_id", "fingerprint", "component_id")


def subword_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SentencePiece ids and how many there are."""
    return subwords.encode(_table(spark, base, "documents")).withColumn("n_tokens", F.size("ids").cast("long"))


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that answer each benchmark item best, to find benchmark texts in the corpus."""
    return lexical.best_documents(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's group of texts that share most of their five-word runs."""
    return jaccard.similar_documents(_table(spark, base, "documents"))


def aligned_tokens(spark: SparkSession, base: str) -> DataFrame:
    """How well the tokens of two vocabularies line up in every document."""
    return alignment.alignment_report(_table(spark, base, "documents"))
