"""Deep pages hold the cards that sorting the whole search would put there."""

from __future__ import annotations

from souk.operators import catalog
from souk.sources.tables import Tables
from tests.conftest import data_dir


def test_every_page_equals_its_part_of_the_sorted_cards(spark):
    for scale in ("sf0.001", "odd"):
        t = Tables(spark, data_dir(scale))
        items, images = t.marketplace_items, t.item_images
        cards = list(map(tuple, catalog.listing_cards(items, images).orderBy(*catalog.card_order()).collect()))
        directory = catalog.card_directory(items, images)
        for skip in (0, 7, len(cards) // 2, len(cards) - 3, len(cards), len(cards) + 50):
            page = list(map(tuple, catalog.deep_page(items, images, directory, skip, 10).collect()))
            assert page == cards[skip:skip + 10]


def test_only_the_hours_of_the_page_are_sorted(spark):
    items = spark.range(1000).selectExpr(
        "id AS item_id", "'t' AS title", "1.0 AS price", "'c' AS category", "'new' AS condition", "'a' AS city",
        "'b' AS state", "0 AS views_count", "0 AS saves_count", "true AS is_active",
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, CAST(id AS INT)) AS created_at")
    images = spark.createDataFrame([], "item_id long, image_url string, is_thumbnail boolean")
    page = catalog.deep_page(items, images, catalog.card_directory(items, images), 600, 5)
    assert [row.item_id for row in page.collect()] == [399, 398, 397, 396, 395]
    plan = page._jdf.queryExecution().optimizedPlan().toString()
    assert "2024-01-01 06:00:00" in plan and "2024-01-01 07:00:00" in plan
