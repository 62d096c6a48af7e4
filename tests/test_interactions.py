"""Metadata numbers, seller counters and personal recommendations on small rows."""

from __future__ import annotations

import random

from souk.operators import sellers


def test_seller_counters_name_the_listing_owner(spark):
    # made-up events: a view, a seller's own message, a buyer's message, an unknown listing, an invalid record
    events = spark.createDataFrame(
        [("item_viewed", True, 1, None), ("message_sent", True, 1, "s1"), ("message_sent", True, 1, "b1"),
         ("message_sent", True, 1, None), ("item_saved", True, 9, None), ("item_saved", False, 1, None)],
        "kind string, valid boolean, item_id long, buyer_id string")
    items = spark.createDataFrame([(1, "s1"), (2, "s2")], "item_id long, seller_id string")
    assert [tuple(r) for r in sellers.seller_counters(events, items).collect()] == [("s1", 1, 0, 2)]
