"""Skew-safe numbering and running extremes equal a plain window, whatever the data and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.functions.ids import sequential_ids
from souk.functions.running import prior_extreme

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(0, 5000), st.integers(0, 3)),
                min_size=1, max_size=60)


def _frame(spark, rows, parts):
    t0 = dt.datetime(2025, 3, 1)
    data = [(i, k, t0 + dt.timedelta(minutes=m), v) for i, (k, m, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, k string, ts timestamp_ntz, v int").repartition(parts)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, parts=st.integers(1, 5))
def test_sequential_ids_equal_row_number(spark, rows, parts):
    df = _frame(spark, rows, parts)
    got = sequential_ids(df, [F.col("ts"), F.col("seq")], F.date_trunc("hour", "ts"), 0, name="n", partition_by=["k"])
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("ts", "seq")).cast("bigint"))
    assert sorted(got.select("seq", "n").collect()) == sorted(want.select("seq", "n").collect())


@settings(max_examples=12, deadline=None)
@given(rows=ROWS, parts=st.integers(1, 5))
def test_prior_extreme_equals_window(spark, rows, parts):
    df = _frame(spark, rows, parts)
    val = F.when(F.col("v") > 1, F.col("ts"))
    got = prior_extreme(df, ["k"], [F.col("ts").asc(), F.col("seq").asc()], F.to_date("ts"), F.col("_bk").asc(),
                        val, "p", "max")
    w = Window.partitionBy("k").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("p", F.max(val).over(w))
    assert sorted(got.select("seq", "p").collect()) == sorted(want.select("seq", "p").collect())
