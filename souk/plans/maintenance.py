"""Listing maintenance jobs: inserts with new ids, image rows, partial edits, deletes and full upkeep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import listings as ls
from souk.session import new_work_dir
from souk.sources.snapshots import create_snapshot, read_snapshot, update_snapshot
from souk.sources.tables import Tables

#: Buckets of the stored listings; a table of billions needs thousands.
LISTING_BUCKETS = 16

_ROW_COLUMNS = ("seq",) + ls.LISTING_COLUMNS


def append_rows(spark: SparkSession, base: str) -> DataFrame:
    """New listings from create changes with their assigned ids and defaults."""
    t = Tables(spark, base)
    return ls.append_rows(t.listing_changes, t.marketplace_items)["rows"].select(*_ROW_COLUMNS)


def append_rows_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Inserted listing rows and rejected creates with a reason."""
    t = Tables(spark, base)
    out = ls.append_rows(t.listing_changes, t.marketplace_items)
    return {"rows": out["rows"].select(*_ROW_COLUMNS), "rejects": out["rejects"]}


_CREATES = """
c AS (SELECT DISTINCT * FROM listing_changes WHERE op = 'create'),
a AS (SELECT * EXCLUDE (item_id), (SELECT max(item_id) FROM marketplace_items) + row_number() OVER (ORDER BY ts, seq) AS item_id
      FROM c WHERE title IS NOT NULL AND price IS NOT NULL AND seller_id IS NOT NULL)"""

APPEND_ROWS_SQL = "WITH " + _CREATES + """
SELECT seq, item_id, seller_id, title, description, category, price, city, state, zip_code, condition,
       0 AS views_count, 0 AS saves_count, ts AS created_at, ts AS updated_at, true AS is_active
FROM a
"""


def create_listings(spark: SparkSession, base: str) -> DataFrame:
    """Image rows of created listings: position is the upload order, the first is the thumbnail."""
    t = Tables(spark, base)
    return ls.create_listings(t.listing_changes, t.marketplace_items, t.item_images)["images"]


def create_listings_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """New listings, their image rows, and rejected creates with a reason."""
    t = Tables(spark, base)
    return ls.create_listings(t.listing_changes, t.marketplace_items, t.item_images)


CREATE_LISTINGS_SQL = "WITH " + _CREATES + """,
e AS (SELECT item_id, ts, seq, unnest(images) AS img, generate_subscripts(images, 1) - 1 AS pos FROM a)
SELECT item_id, CAST(pos AS INTEGER) AS upload_order, img.image_url AS image_url, pos = 0 AS is_thumbnail,
       ts AS created_at,
       (SELECT max(image_id) FROM item_images) + row_number() OVER (ORDER BY ts, seq, pos) AS image_id
FROM e WHERE img.image_url IS NOT NULL
"""


def patch_listings(spark: SparkSession, base: str) -> DataFrame:
    """The listings table after sellers' partial edits."""
    t = Tables(spark, base)
    return ls.patch_listings(t.listing_changes, t.marketplace_items)["items"]


def patch_listings_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Patched listings and the ignored patches with a reason."""
    t = Tables(spark, base)
    return ls.patch_listings(t.listing_changes, t.marketplace_items)


_PATCHED = ", ".join(
    f"first({c} ORDER BY p.ts DESC, p.seq DESC) FILTER (WHERE {c} IS NOT NULL) AS p_{c}"
    for c in ls.PATCHABLE)

PATCH_LISTINGS_SQL = """
WITH p AS (SELECT DISTINCT * FROM listing_changes WHERE op = 'patch'),
v AS (SELECT p.* FROM p JOIN marketplace_items m ON m.item_id = p.item_id AND m.seller_id = p.seller_id),
g AS (SELECT item_id, """ + _PATCHED.replace("p.ts", "ts").replace("p.seq", "seq") + """ FROM v GROUP BY item_id)
SELECT m.item_id, m.seller_id, """ + ", ".join(f"coalesce(g.p_{c}, m.{c}) AS {c}" for c in ls.PATCHABLE[:4]) + """,
       """ + ", ".join(f"coalesce(g.p_{c}, m.{c}) AS {c}" for c in ("city", "state", "zip_code", "condition")) + """,
       m.views_count, m.saves_count, m.created_at, m.updated_at, m.is_active
FROM marketplace_items m LEFT JOIN g ON g.item_id = m.item_id
"""


def patch_stored_listings(spark: SparkSession, base: str) -> DataFrame:
    """The listings table after the same edits, kept in key buckets of which only the edited ones are rewritten."""
    t = Tables(spark, base)
    stored = new_work_dir(spark, "listings")
    create_snapshot(t.marketplace_items, stored, "item_id", LISTING_BUCKETS)
    update_snapshot(t.listing_changes.where("op = 'patch'"), stored,
                    lambda changes, items: ls.patch_listings(changes, items)["items"], "edits")
    return read_snapshot(spark, stored)


PATCH_STORED_LISTINGS_SQL = PATCH_LISTINGS_SQL


def delete_cascade(spark: SparkSession, base: str) -> DataFrame:
    """What each table loses when sellers' valid deletes cascade."""
    return delete_cascade_outputs(spark, base)["report"]


def delete_cascade_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """New snapshots of the five affected tables and the per-table report."""
    t = Tables(spark, base)
    tables = {n: t[n] for n in ("marketplace_items", "item_images", "item_saved", "marketplace_messages",
                                 "user_activity")}
    return ls.delete_cascade(tables, ls.valid_deletes(t.listing_changes, t.marketplace_items))


DELETE_CASCADE_SQL = """
WITH d AS (SELECT DISTINCT c.item_id FROM listing_changes c JOIN marketplace_items m
           ON m.item_id = c.item_id AND m.seller_id = c.seller_id WHERE c.op = 'delete')
SELECT 'marketplace_items' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE item_id IN (SELECT item_id FROM d)) AS rows_removed, 0 AS rows_nulled FROM marketplace_items
UNION ALL
SELECT 'item_images', count(*), count(*) FILTER (WHERE item_id IN (SELECT item_id FROM d)), 0 FROM item_images
UNION ALL
SELECT 'item_saved', count(*), count(*) FILTER (WHERE item_id IN (SELECT item_id FROM d)), 0 FROM item_saved
UNION ALL
SELECT 'marketplace_messages', count(*), count(*) FILTER (WHERE item_id IN (SELECT item_id FROM d)), 0
FROM marketplace_messages
UNION ALL
SELECT 'user_activity', count(*), 0, count(*) FILTER (WHERE item_id IN (SELECT item_id FROM d)) FROM user_activity
"""


def listing_upkeep(spark: SparkSession, base: str) -> DataFrame:
    """The listings table after all sellers' creates, patches and deletes."""
    return listing_upkeep_outputs(spark, base)["marketplace_items"]


def listing_upkeep_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """New snapshots of listings, images, saves, messages and activity, plus ignored changes."""
    t = Tables(spark, base)
    return ls.listing_upkeep(t.listing_changes, t.marketplace_items, t.item_images, t.item_saved,
                             t.marketplace_messages, t.user_activity)


def listing_upkeep_ignored(spark: SparkSession, base: str) -> DataFrame:
    """Listing changes that did not apply, with the reason: unknown item, wrong seller or missing field."""
    return listing_upkeep_outputs(spark, base)["ignored"]
