"""Wishlist jobs: change-log replay, counters, expiring cache, reconciliation and pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from souk.operators import catalog as cat
from souk.operators import wishlist as wl
from souk.sources.tables import Tables

#: Moment at which the expiring cache is inspected, and its time to live.
CACHE_AS_OF = dt.datetime(2025, 6, 1)
CACHE_TTL_DAYS = 30


def apply_wishlist_events(spark: SparkSession, base: str) -> DataFrame:
    """Real wishlist transitions (+1 / -1) of the change log over the saved snapshot."""
    t = Tables(spark, base)
    return wl.wishlist_transitions(t.item_saved, t.wishlist_events, t.marketplace_items)


def apply_save_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every listing's saves counter after the real transitions, never below zero."""
    t = Tables(spark, base)
    items = t.marketplace_items
    return wl.apply_save_counts(items, wl.wishlist_transitions(t.item_saved, t.wishlist_events, items))


def wishlist_sync(spark: SparkSession, base: str) -> DataFrame:
    """The wishlist snapshot after the change log."""
    return wishlist_sync_outputs(spark, base)["saved"]


def wishlist_sync_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """New ``item_saved`` snapshot, listings with updated counters, and the transitions."""
    t = Tables(spark, base)
    return wl.wishlist_sync(t.item_saved, t.wishlist_events, t.marketplace_items)


def expiring_wishlists(spark: SparkSession, base: str) -> DataFrame:
    """Wishlists live in the expiring cache on 2025-06-01."""
    t = Tables(spark, base)
    return wl.expiring_wishlists(t.wishlist_events, t.marketplace_items, CACHE_AS_OF, CACHE_TTL_DAYS)


def reconcile_wishlists(spark: SparkSession, base: str) -> DataFrame:
    """Cached wishlist when not empty, else the stored one, labelled by origin."""
    t = Tables(spark, base)
    cached = wl.expiring_wishlists(t.wishlist_events, t.marketplace_items, CACHE_AS_OF, CACHE_TTL_DAYS)
    return wl.reconcile_wishlists(cached, t.item_saved)


def reconcile_wishlists_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The served wishlists and the re-warm list (stored rows served instead of the cache)."""
    served = reconcile_wishlists(spark, base)
    return {"served": served, "rewarm": served.where("origin = 'durable'")}


def insert_if_absent(spark: SparkSession, base: str) -> DataFrame:
    """The wishlist table after inserting save events that were not yet stored."""
    t = Tables(spark, base)
    return wl.insert_saves_if_absent(t.item_saved, t.wishlist_events)


INSERT_IF_ABSENT_SQL = """
WITH stored AS (SELECT user_id, item_id, arg_min(saved_at, save_id) AS saved_at FROM item_saved GROUP BY 1, 2),
new AS (
  SELECT user_id, item_id, arg_min(ts, (ts, seq)) AS saved_at
  FROM (SELECT DISTINCT * FROM wishlist_events) WHERE op = 'save' AND item_id IS NOT NULL
  GROUP BY 1, 2
)
SELECT user_id, item_id, saved_at, false AS inserted FROM stored
UNION ALL
SELECT n.user_id, n.item_id, n.saved_at, true FROM new n
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = n.user_id AND s.item_id = n.item_id)
"""


def saved_counts(spark: SparkSession, base: str) -> DataFrame:
    """Wishlist size of every user account."""
    t = Tables(spark, base)
    return wl.saved_counts(t.item_saved, t.user_accounts)


SAVED_COUNTS_SQL = """
SELECT u.user_id, coalesce(c.n, 0) AS saved FROM user_accounts u
LEFT JOIN (SELECT user_id, count(DISTINCT item_id) AS n FROM item_saved GROUP BY 1) c ON c.user_id = u.user_id
"""


def saved_listings(spark: SparkSession, base: str) -> DataFrame:
    """Each user's wishlist as cards of still-active listings."""
    t = Tables(spark, base)
    return wl.saved_listings(t.item_saved, cat.listing_cards(t.marketplace_items, t.item_images))


SAVED_LISTINGS_SQL = """
SELECT s.user_id, c.* FROM (SELECT DISTINCT user_id, item_id FROM item_saved) s
JOIN (
  SELECT m.item_id, m.title, CAST(m.price AS DOUBLE) AS price, m.category, m.condition, m.city, m.state,
         m.views_count, m.saves_count, m.created_at, i.image_url AS thumbnail
  FROM marketplace_items m LEFT JOIN item_images i ON i.item_id = m.item_id AND i.is_thumbnail
  WHERE m.is_active
) c ON c.item_id = s.item_id
"""


def saved_page(spark: SparkSession, base: str) -> DataFrame:
    """First page (20) of each user's saved listings, newest listing first, with the total."""
    t = Tables(spark, base)
    return wl.saved_page(t.item_saved, t.marketplace_items, skip=0, limit=20)


SAVED_PAGE_SQL = """
WITH totals AS (SELECT user_id, count(*) AS total FROM item_saved GROUP BY 1),
r AS (
  SELECT s.user_id, CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY m.created_at DESC NULLS FIRST, m.item_id)
                         AS INTEGER) AS rank,
         m.item_id, m.title, CAST(m.price AS DOUBLE) AS price, m.is_active, m.created_at
  FROM item_saved s JOIN marketplace_items m ON m.item_id = s.item_id
)
SELECT r.*, t.total FROM r JOIN totals t USING (user_id) WHERE rank > 0 AND rank <= 20
"""
