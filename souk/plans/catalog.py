"""Catalog jobs: search, cards, home page, detail pages, menus and lookups.

Each job reads the stored tables under ``base`` and returns one DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names; the tests run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import catalog as cat
from souk.sources.tables import Tables

#: Filters of the standard search: the word "phone" priced 100 to 2,500.
BROWSE_FILTERS = {"search": "phone", "min_price": 100, "max_price": 2500}


def browse_listings(spark: SparkSession, base: str) -> DataFrame:
    """First page (20 cards) of the standard search, newest first, with the match total."""
    t = Tables(spark, base)
    return cat.browse_listings(t.marketplace_items, t.item_images, skip=0, limit=20, **BROWSE_FILTERS)


BROWSE_LISTINGS_SQL = """
WITH m AS (
  SELECT * FROM marketplace_items
  WHERE is_active AND price >= 100 AND price <= 2500
    AND (coalesce(title ILIKE '%phone%', false) OR coalesce(description ILIKE '%phone%', false))
)
SELECT m.item_id, m.title, CAST(m.price AS DOUBLE) AS price, m.category, m.condition, m.city, m.state,
       m.views_count, m.saves_count, m.created_at, i.image_url AS thumbnail,
       (SELECT count(*) FROM m) AS total
FROM m LEFT JOIN item_images i ON i.item_id = m.item_id AND i.is_thumbnail
ORDER BY m.created_at DESC NULLS FIRST, m.item_id, i.image_url NULLS FIRST
LIMIT 20 OFFSET 0
"""


def count_listings(spark: SparkSession, base: str) -> DataFrame:
    """Number of listings the standard search matches."""
    return cat.count_listings(Tables(spark, base).marketplace_items, **BROWSE_FILTERS)


COUNT_LISTINGS_SQL = """
SELECT count(*) AS total FROM marketplace_items
WHERE is_active AND price >= 100 AND price <= 2500
  AND (coalesce(title ILIKE '%phone%', false) OR coalesce(description ILIKE '%phone%', false))
"""


def filter_listings(spark: SparkSession, base: str) -> DataFrame:
    """Active phones up to 1,000 in cities containing "lake"."""
    return cat.filter_listings(Tables(spark, base).marketplace_items, category="Phones", search=None,
                               min_price=0, max_price=1000, condition="", city="lake")


FILTER_LISTINGS_SQL = """
SELECT item_id, seller_id, title, category, price, condition, city, state, created_at
FROM marketplace_items
WHERE is_active AND category = 'Phones' AND price >= 0 AND price <= 1000
  AND contains(lower(city), 'lake')
"""


def keyword_search(spark: SparkSession, base: str) -> DataFrame:
    """Active listings matching the phrase ``working_like`` (``_`` is a wildcard)."""
    return cat.keyword_search(Tables(spark, base).marketplace_items, "working_like")


KEYWORD_SEARCH_SQL = """
SELECT item_id, seller_id, title, category, price, condition, city, state, created_at
FROM marketplace_items
WHERE is_active AND (coalesce(title ILIKE '%working_like%', false)
                     OR coalesce(description ILIKE '%working_like%', false))
"""


def filter_by_location(spark: SparkSession, base: str) -> DataFrame:
    """Active listings in exactly Lakemont, Northmark."""
    return cat.filter_by_location(Tables(spark, base).marketplace_items, city="Lakemont", state="Northmark")


FILTER_BY_LOCATION_SQL = """
SELECT item_id, seller_id, title, category, price, condition, city, state, created_at
FROM marketplace_items WHERE is_active AND city = 'Lakemont' AND state = 'Northmark'
"""


def listing_cards(spark: SparkSession, base: str) -> DataFrame:
    """Every active listing's cards, one per thumbnail-flagged image."""
    t = Tables(spark, base)
    return cat.listing_cards(t.marketplace_items, t.item_images)


_CARDS_SQL = """
SELECT m.item_id, m.title, CAST(m.price AS DOUBLE) AS price, m.category, m.condition, m.city, m.state,
       m.views_count, m.saves_count, m.created_at, i.image_url AS thumbnail
FROM marketplace_items m LEFT JOIN item_images i ON i.item_id = m.item_id AND i.is_thumbnail
WHERE m.is_active
"""
LISTING_CARDS_SQL = _CARDS_SQL


def best_image(spark: SparkSession, base: str) -> DataFrame:
    """One display image (as a zero- or one-element array) per active listing."""
    t = Tables(spark, base)
    return cat.best_image(t.marketplace_items, t.item_images)


BEST_IMAGE_SQL = """
WITH ranked AS (
  SELECT item_id, image_url,
         row_number() OVER (PARTITION BY item_id
                            ORDER BY CASE WHEN is_thumbnail IS NULL THEN 0 WHEN is_thumbnail THEN 1 ELSE 2 END,
                                     upload_order ASC NULLS LAST, image_id) AS rn
  FROM item_images
)
SELECT m.item_id,
       CASE WHEN r.image_url IS NULL OR r.image_url = '' THEN []::VARCHAR[] ELSE [r.image_url] END AS images
FROM marketplace_items m LEFT JOIN ranked r ON r.item_id = m.item_id AND r.rn = 1
WHERE m.is_active
"""


def listings_with_seller(spark: SparkSession, base: str) -> DataFrame:
    """Active listings with their seller's public profile as a nested record."""
    t = Tables(spark, base)
    return cat.listings_with_seller(t.marketplace_items, t.user_accounts)


LISTINGS_WITH_SELLER_SQL = """
SELECT m.item_id, m.title, m.seller_id,
       CASE WHEN m.seller_id IS NULL THEN NULL
            ELSE {'user_id': u.user_id, 'name': u.name, 'city': u.city, 'state': u.state} END AS seller
FROM marketplace_items m LEFT JOIN user_accounts u ON u.user_id = m.seller_id
WHERE m.is_active
"""


def seller_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Seller id, e-mail, name and title of every active listing whose seller has an account."""
    t = Tables(spark, base)
    return cat.seller_contacts(t.marketplace_items, t.user_accounts)


SELLER_CONTACTS_SQL = """
SELECT m.item_id, m.seller_id, u.email AS seller_email, u.name AS seller_name, m.title AS item_title
FROM marketplace_items m JOIN user_accounts u ON u.user_id = m.seller_id
WHERE m.is_active
"""


def category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Active listings per category for the category menu."""
    return cat.category_counts(Tables(spark, base).marketplace_items)


CATEGORY_COUNTS_SQL = """
SELECT category, count(*) AS listings FROM marketplace_items WHERE is_active GROUP BY category
"""


def distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    """Distinct city and state pairs of active listings for the location menu."""
    return cat.distinct_locations(Tables(spark, base).marketplace_items)


DISTINCT_LOCATIONS_SQL = """
SELECT DISTINCT city, state FROM marketplace_items WHERE is_active
"""


def listing_details(spark: SparkSession, base: str) -> DataFrame:
    """Detail page of every active listing with its image URLs in upload order."""
    t = Tables(spark, base)
    return cat.listing_details(t.marketplace_items, t.item_images)


LISTING_DETAILS_SQL = """
WITH imgs AS (
  SELECT item_id, list(image_url ORDER BY upload_order ASC NULLS LAST, image_id) AS images
  FROM item_images WHERE image_url IS NOT NULL GROUP BY item_id
)
SELECT m.item_id, m.seller_id, m.title, m.description, m.category, CAST(m.price AS DOUBLE) AS price,
       m.condition, m.city, m.state, m.views_count, m.saves_count, m.created_at,
       coalesce(i.images, []::VARCHAR[]) AS images
FROM marketplace_items m LEFT JOIN imgs i ON i.item_id = m.item_id
WHERE m.is_active
"""


def home_feed(spark: SparkSession, base: str) -> DataFrame:
    """Trending, most saved and new arrivals: the top 10 of the 120 newest cards each."""
    t = Tables(spark, base)
    return cat.home_feed(t.marketplace_items, t.item_images)


_POOL_SQL = """
WITH cards AS (""" + _CARDS_SQL + """),
pool AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS FIRST, item_id, thumbnail NULLS FIRST) AS pool_rank
  FROM cards
  QUALIFY pool_rank <= 120
)"""

_CARD_COLS = "item_id, title, price, category, condition, city, state, views_count, saves_count, created_at, thumbnail"

HOME_FEED_SQL = _POOL_SQL + """
SELECT """ + _CARD_COLS + """, section, CAST(r AS INTEGER) AS rank, CAST(pool_rank AS INTEGER) AS pool_rank FROM (
  SELECT *, 'trending' AS section, row_number() OVER (ORDER BY views_count DESC NULLS LAST, pool_rank) AS r FROM pool
  UNION ALL
  SELECT *, 'most_saved' AS section, row_number() OVER (ORDER BY saves_count DESC NULLS LAST, pool_rank) AS r FROM pool
  UNION ALL
  SELECT *, 'new_arrivals' AS section, row_number() OVER (ORDER BY pool_rank) AS r FROM pool
) WHERE r <= 10
"""


def trending_listings(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 cards by lifetime views among the 120 newest."""
    t = Tables(spark, base)
    return cat.trending_listings(t.marketplace_items, t.item_images)


TRENDING_LISTINGS_SQL = _POOL_SQL + """
SELECT """ + _CARD_COLS + """, CAST(r AS INTEGER) AS rank, CAST(pool_rank AS INTEGER) AS pool_rank FROM (
  SELECT *, row_number() OVER (ORDER BY views_count DESC NULLS LAST, pool_rank) AS r FROM pool
) WHERE r <= 10
"""


def most_saved_listings(spark: SparkSession, base: str) -> DataFrame:
    """Top 10 cards by saves count among the 120 newest."""
    t = Tables(spark, base)
    return cat.most_saved_listings(t.marketplace_items, t.item_images)


MOST_SAVED_LISTINGS_SQL = _POOL_SQL + """
SELECT """ + _CARD_COLS + """, CAST(r AS INTEGER) AS rank, CAST(pool_rank AS INTEGER) AS pool_rank FROM (
  SELECT *, row_number() OVER (ORDER BY saves_count DESC NULLS LAST, pool_rank) AS r FROM pool
) WHERE r <= 10
"""


def new_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """The 10 newest active cards."""
    t = Tables(spark, base)
    return cat.new_arrivals(t.marketplace_items, t.item_images)


NEW_ARRIVALS_SQL = _POOL_SQL + """
SELECT """ + _CARD_COLS + """, CAST(pool_rank AS INTEGER) AS rank, CAST(pool_rank AS INTEGER) AS pool_rank
FROM pool WHERE pool_rank <= 10
"""


def pool_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Pool cards per category of the home page's fixed menu."""
    t = Tables(spark, base)
    return cat.pool_category_counts(t.marketplace_items, t.item_images)


POOL_CATEGORY_COUNTS_SQL = _POOL_SQL + """
SELECT c.category, count(p.item_id) AS cards
FROM (VALUES ('Phones'), ('Laptops'), ('Audio'), ('Cameras'), ('Gaming'), ('Wearables')) c(category)
LEFT JOIN pool p ON p.category = c.category
GROUP BY c.category
"""


def lookup_listings(spark: SparkSession, base: str) -> DataFrame:
    """The listings named by contact requests, inactive included, with unknown ids flagged."""
    t = Tables(spark, base)
    return cat.lookup_listings(t.marketplace_items, t.contact_requests)


LOOKUP_LISTINGS_SQL = """
SELECT k.item_id, m.item_id IS NOT NULL AS found, m.title, m.seller_id, m.is_active,
       CAST(m.price AS DOUBLE) AS price
FROM (SELECT DISTINCT item_id FROM contact_requests WHERE item_id IS NOT NULL) k
LEFT JOIN marketplace_items m ON m.item_id = k.item_id
"""


def lookup_users(spark: SparkSession, base: str) -> DataFrame:
    """Profiles of every buyer who sent a contact request, inactive accounts included."""
    t = Tables(spark, base)
    return cat.lookup_users(t.user_accounts, t.contact_requests.select("buyer_id").withColumnRenamed(
        "buyer_id", "user_id"), by="user_id", active_only=False)


LOOKUP_USERS_SQL = """
SELECT k.user_id, u.user_id IS NOT NULL AS found, u.name, u.email, u.city, u.state, u.is_verified, u.is_active
FROM (SELECT DISTINCT buyer_id AS user_id FROM contact_requests WHERE buyer_id IS NOT NULL) k
LEFT JOIN user_accounts u ON u.user_id = k.user_id
"""


def deep_listing_page(spark: SparkSession, base: str) -> DataFrame:
    """Cards 501 to 520 of all active listings, found through the number of cards per hour."""
    t = Tables(spark, base)
    directory = cat.card_directory(t.marketplace_items, t.item_images)
    return cat.deep_page(t.marketplace_items, t.item_images, directory, skip=500, limit=20)


DEEP_LISTING_PAGE_SQL = """
SELECT m.item_id, title, CAST(price AS DOUBLE) AS price, category, condition, city, state, views_count, saves_count,
       m.created_at, g.image_url AS thumbnail
FROM marketplace_items m LEFT JOIN item_images g ON g.item_id = m.item_id AND g.is_thumbnail
WHERE m.is_active
ORDER BY m.created_at DESC NULLS FIRST, m.item_id, thumbnail NULLS FIRST
LIMIT 20 OFFSET 500
"""
