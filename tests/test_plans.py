"""Physical plans: filters reach the scan, columns are pruned, per-key top-k is a window group limit."""

from __future__ import annotations

from souk.plans import activity, catalog, messaging
from tests.conftest import data_dir


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_filters_are_pushed_and_images_filtered_by_page(spark):
    plan = _plan(catalog.browse_listings(spark, data_dir("sf0.01")))
    assert "EqualTo(is_active,true)" in plan and "GreaterThanOrEqual(price,100.00)" in plan
    assert "LessThanOrEqual(price,2500.00)" in plan
    assert "TakeOrderedAndProject" in plan and "LeftSemi" in plan


def test_cards_read_only_needed_columns(spark):
    plan = _plan(catalog.listing_cards(spark, data_dir("sf0.01")))
    items_scan = [line for line in plan.split("\n") if "marketplace_items" in line and "ReadSchema" in line][0]
    assert "description" not in items_scan.split("ReadSchema")[1]


def test_per_user_top_k_is_a_window_group_limit(spark):
    for df in (activity.activity_feed(spark, data_dir("sf0.01")), messaging.inbox_page(spark, data_dir("sf0.01")),
               messaging.inbox_threads(spark, data_dir("sf0.01"))):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_long_texts_stay_out_of_the_constraint_joins(spark):
    from souk.plans import quality
    plan = quality.check_constraints(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    joined = [line for line in plan.split("\n") if "Join" in line]
    assert joined and "message_text" in plan
    for line in plan.split("\n"):
        if "Project" in line and "_own" not in line:
            assert "message_text" not in line and "user_agent" not in line


def test_rate_limits_read_the_log_twice_at_most(spark):
    from souk.plans import throttle
    for job in (throttle.token_bucket, throttle.throttle_by_policy):
        plan = job(spark, data_dir("sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 2
