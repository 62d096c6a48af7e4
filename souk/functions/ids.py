"""Sequential ids over a global order, without a single-partition window.

New rows (listings, messages, images, saves) get ``start + 1, start + 2, ...``
in the order of their change log. A plain ``row_number()`` over an unpartitioned
window would sort every row in one task. Instead rows are cut into buckets
that are monotone in the order (for example the minute of ``ts``): each bucket
is numbered by its own window, and a small table of per-bucket counts gives
each bucket its offset. The result is the same numbering, computed in
parallel, and repeatable for the same input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def minute_bucket(ts: str = "ts") -> Column:
    """Bucket for orders that start with a timestamp column: its minute as text, the same in every session zone."""
    return F.substring(F.col(ts).cast("string"), 1, 16)


def clock_micros(ts: str = "ts") -> Column:
    """Microseconds of a timestamp column's own clock reading, the same in every session zone."""
    return F.unix_micros(F.concat(F.col(ts).cast("string"), F.lit("Z")).cast("timestamp"))


def sequential_ids(df: DataFrame, order_by: list[Column], bucket: Column, start: Column | int,
                   name: str = "id", rank_name: str | None = None, partition_by: list[str] | None = None,
                   bucket_nulls_last: bool = False) -> DataFrame:
    """Add ``name = start + rank`` where rank counts rows 1, 2, ... in ``order_by``.

    ``bucket`` must be non-decreasing along ``order_by`` (NULL buckets sort
    first, or last with ``bucket_nulls_last``). With ``partition_by`` the
    numbering restarts in every group, and a group holding a large share of
    the rows is still numbered by many tasks, one per bucket. ``start`` may
    be a scalar column such as the current largest id of a table.
    """
    keys = list(partition_by or [])
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    bucket_order = F.col("_bucket").asc_nulls_last() if bucket_nulls_last else F.col("_bucket").asc_nulls_first()
    # One row per group and bucket: small next to the data, so one ordered pass is cheap.
    w = (Window.partitionBy(*keys) if keys else Window).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.col("_bucket").alias("_ob"),
                            F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    numbered = b.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order_by)))
    cond = numbered["_bucket"].eqNullSafe(offsets["_ob"])
    for k in keys:
        cond = cond & numbered[k].eqNullSafe(offsets[k])
    out = numbered.join(offsets, cond, "inner").drop(*[offsets[k] for k in keys]).drop("_ob")
    rank = (F.col("_offset") + F.col("_rn")).cast("bigint")
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = out.withColumn(name, (F.coalesce(start_col.cast("bigint"), F.lit(0)) + rank).cast("bigint"))
    if rank_name:
        out = out.withColumn(rank_name, rank)
    return out.drop("_bucket", "_rn", "_offset")
