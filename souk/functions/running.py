"""Running minimum and maximum over earlier rows of a group, in two levels.

A window over a whole group sorts all of that group's rows in one task. For
minimum and maximum the running value splits exactly: the value over
earlier rows of the same bucket (a window per group and bucket) combined
with the value over all earlier buckets (a window over a small table of one
row per group and bucket). A group holding a large share of the rows is
then spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prior_extreme(df: DataFrame, keys: list[str], order_by: list[Column], bucket: Column, bucket_order: Column,
                  value: Column, name: str, fn: str = "max") -> DataFrame:
    """Add ``name``: the ``fn`` (``"min"`` or ``"max"``) of ``value`` over rows strictly before each row.

    ``order_by`` orders rows within a group; ``bucket`` must be monotone
    along it, never NULL, and ``bucket_order`` orders buckets the same way.
    NULL values are ignored.
    """
    agg = F.max if fn == "max" else F.min
    pick = F.greatest if fn == "max" else F.least
    b = df.withColumn("_bk", bucket).withColumn("_val", value)
    w_in = Window.partitionBy(*keys, "_bk").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_in_bucket", agg("_val").over(w_in))
    per_bucket = b.groupBy(*keys, "_bk").agg(agg("_val").alias("_bucket_val"))
    w_prev = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bk").alias("_pb"),
                                   agg("_bucket_val").over(w_prev).alias("_before"))
    cond = b["_bk"] == per_bucket["_pb"]
    for k in keys:
        cond = cond & (b[k] == per_bucket[f"_k_{k}"])
    out = b.join(per_bucket, cond, "inner")
    return (out.withColumn(name, pick(F.col("_in_bucket"), F.col("_before")))
            .drop("_bk", "_val", "_in_bucket", "_pb", "_before", *[f"_k_{k}" for k in keys]))
