"""Tables stored in matching buckets, so that joins and groupings on their key need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_bucketed(rows: DataFrame, table: str, location: str, key: str, buckets: int) -> DataFrame:
    """Store ``rows`` below ``location`` as catalogue table ``table`` in sorted buckets of ``key``; returns it.

    Tables with the same number of buckets of the same key join where they lie:
    with listings and images both in buckets of ``item_id``, cards, details and
    best images read each bucket once and send nothing over the network. Each
    bucket is one file, written and read by one task: choose enough of them. An
    existing table is not replaced.
    """
    (rows.repartition(buckets, key).write.option("path", location).bucketBy(buckets, key).sortBy(key)
     .saveAsTable(table))
    return rows.sparkSession.table(table)
