"""Listings and images in matching buckets join without a shuffle and give the same rows."""

from __future__ import annotations

from souk.operators import catalog
from souk.sources.bucketed import store_bucketed
from souk.sources.tables import Tables
from tests.conftest import data_dir


def test_catalog_joins_need_no_exchange(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.01"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = store_bucketed(t.marketplace_items, "bucketed_items", str(tmp_path / "items"), "item_id", 8)
        images = store_bucketed(t.item_images, "bucketed_images", str(tmp_path / "images"), "item_id", 8)
        for job in (catalog.listing_cards, catalog.best_image, catalog.listing_details):
            found, plain = job(items, images), job(t.marketplace_items, t.item_images)
            assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" in plain._jdf.queryExecution().executedPlan().toString()
            assert sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE IF EXISTS bucketed_items")
        spark.sql("DROP TABLE IF EXISTS bucketed_images")
