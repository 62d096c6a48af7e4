"""Stored tables that take changes one key bucket at a time.

A snapshot is cut into buckets by a hash of its key. A change log that touches
few keys then reads and rewrites only their buckets, however large the table.

Files are never replaced or removed. An update writes its buckets to a folder
of its own and then appends one file to ``versions``, which names the folder
of each bucket: until then readers see the table as it was, and afterwards as
it is. An update that stopped half-way leaves a folder that nothing names. One
that is repeated under the same batch name changes nothing, so counters are
never counted twice. One writer at a time may update a snapshot.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSIONS = "version long, batch string, bucket int, folder string, key string, buckets int, columns string"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, location: str, key: str, buckets: int, version: int, batch: str,
           touched: Collection[int]) -> None:
    spark = rows.sparkSession
    folder = f"{location}/rows/{uuid.uuid4().hex}"
    # Rebalancing gives small buckets one file each and splits one that holds a hot key.
    (rows.withColumn("_bucket", _bucket(key, buckets)).hint("rebalance", "_bucket")
     .write.partitionBy("_bucket").parquet(folder))
    stored = spark.read.schema("_bucket int").parquet(folder)
    filled = {row[0] for row in stored.select("_bucket").distinct().collect()}
    if not filled <= set(touched):
        raise ValueError(f"an update of {location} moved rows to other values of {key}")
    names = [(version, batch, b, f"{folder}/_bucket={b}" if b in filled else None, key, buckets, rows.schema.json())
             for b in touched]
    spark.createDataFrame(names, _VERSIONS).coalesce(1).write.mode("append").parquet(f"{location}/versions")


def create_snapshot(rows: DataFrame, location: str, key: str, buckets: int) -> None:
    """Store ``rows`` as a new snapshot in ``buckets`` buckets of ``key``; ``location`` must not hold one yet.

    After a failure, start again at another location.
    Choose so many buckets that one fits a task or a few: 100 TB in 20,000 buckets is 5 GB each.
    """
    spark = rows.sparkSession
    # Fails where a snapshot exists.
    spark.createDataFrame([], _VERSIONS).write.parquet(f"{location}/versions")
    _write(rows, location, key, buckets, 0, "", range(buckets))


def _current(spark: SparkSession, location: str) -> list[Row]:
    """The newest version of each bucket: as many rows as there are buckets."""
    versions = spark.read.schema(_VERSIONS).parquet(f"{location}/versions")
    return (versions.groupBy("bucket").agg(F.max_by(F.struct("version", "folder", "key", "buckets", "columns"),
                                                    "version").alias("newest"))
            .select("bucket", "newest.*").collect())


def _read(spark: SparkSession, current: list[Row], columns: str) -> DataFrame:
    schema = StructType.fromJson(json.loads(columns))
    folders = [row.folder for row in current if row.folder is not None]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The rows of the snapshot as the last update left them."""
    current = _current(spark, location)
    return _read(spark, current, current[0].columns)


def update_snapshot(changes: DataFrame, location: str, apply: Callable[[DataFrame, DataFrame], DataFrame],
                    batch: str) -> int:
    """Apply a change log to the buckets it touches; returns how many were rewritten.

    ``changes`` has the snapshot's key column. ``apply(changes, rows)`` gets the
    rows of the touched buckets and returns what replaces them; it may add, alter
    or drop rows, with the same columns, of keys that ``changes`` names. A ``batch``
    that was applied before is left out (0), and so is an empty change log.
    """
    spark = changes.sparkSession
    if not spark.read.schema(_VERSIONS).parquet(f"{location}/versions").where(F.col("batch") == batch).isEmpty():
        return 0
    current = _current(spark, location)
    key, buckets, columns = current[0].key, current[0].buckets, current[0].columns
    touched = {row[0] for row in changes.select(_bucket(key, buckets)).distinct().collect()}
    if touched:
        rows = _read(spark, [row for row in current if row.bucket in touched], columns)
        _write(apply(changes, rows).select(*rows.columns), location, key, buckets,
               max(row.version for row in current) + 1, batch, touched)
    return len(touched)
