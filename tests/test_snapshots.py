"""Snapshots in key buckets: updates equal those of whole tables, touch few buckets and count once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.operators import listings, wishlist
from souk.sources.snapshots import create_snapshot, read_snapshot, update_snapshot
from souk.sources.tables import Tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(str, df.collect()))


def _patched(changes, rows):
    return listings.patch_listings(changes, rows)["items"]


def test_patches_of_buckets_equal_patches_of_the_table(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    place = str(tmp_path / "items")
    create_snapshot(t.marketplace_items, place, "item_id", 8)
    patches = t.listing_changes.where("op = 'patch'")
    assert update_snapshot(patches, place, _patched, "day 1") > 0
    assert _rows(read_snapshot(spark, place)) == _rows(_patched(patches, t.marketplace_items))


def test_one_change_rewrites_one_bucket_and_a_retry_counts_once(spark, tmp_path):
    items = Tables(spark, data_dir("sf0.001")).marketplace_items.withColumn("saves_count", F.lit(5))
    place = str(tmp_path / "items")
    create_snapshot(items, place, "item_id", 8)
    before = set((tmp_path / "items" / "rows").rglob("*.parquet"))
    one = items.orderBy("item_id").first().item_id
    saves = spark.createDataFrame([(one, 1), (one, 1)], "item_id long, delta int").select(
        F.monotonically_increasing_id().alias("seq"), F.lit("2024-01-01").cast("timestamp_ntz").alias("ts"), "*")
    count = lambda changes, rows: wishlist.items_with_save_counts(rows, changes)
    assert [update_snapshot(saves, place, count, "saves") for _ in range(2)] == [1, 0]
    after = set((tmp_path / "items" / "rows").rglob("*.parquet"))
    assert before < after and len({path.parent for path in after - before}) == 1
    stored = read_snapshot(spark, place)
    assert stored.where(F.col("item_id") == one).first().saves_count == 7
    assert stored.where("saves_count = 5").count() == items.count() - 1


def test_emptied_buckets_empty_tables_and_failed_updates(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c"), (2, "b")], "id long, v string")
    place = str(tmp_path / "few")
    create_snapshot(rows, place, "id", 4)
    assert _rows(read_snapshot(spark, place)) == _rows(rows)
    with pytest.raises(Exception, match="already exists"):
        create_snapshot(rows, place, "id", 4)
    with pytest.raises(ValueError, match="moved rows"):
        update_snapshot(rows.where("id = 1"), place, lambda c, r: spark.range(50).select("id", F.lit("x").alias("v")), "bad")
    assert _rows(read_snapshot(spark, place)) == _rows(rows)
    assert update_snapshot(rows.where("false"), place, lambda c, r: r, "nothing") == 0
    update_snapshot(rows, place, lambda c, r: r.where("false"), "clear")
    assert read_snapshot(spark, place).count() == 0
    update_snapshot(rows.where("id = 1"), place, lambda c, r: r.union(c), "again")
    assert _rows(read_snapshot(spark, place)) == _rows(rows.where("id = 1"))
