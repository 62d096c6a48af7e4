"""Activity jobs: summaries, popularity, normalised actions, feeds and viewed-item flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import activity as act
from souk.sources.tables import Tables


def activity_summary(spark: SparkSession, base: str) -> DataFrame:
    """Logged actions per user and activity type."""
    return act.activity_summary(Tables(spark, base).user_activity)


ACTIVITY_SUMMARY_SQL = """
SELECT user_id, activity_type, count(*) AS actions FROM user_activity WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def popular_items(spark: SparkSession, base: str) -> DataFrame:
    """The 10 listings with the most activity rows over all time."""
    return act.popular_items(Tables(spark, base).user_activity, k=10)


POPULAR_ITEMS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, item_id, activity_count FROM (
  SELECT item_id, count(*) AS activity_count,
         row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
  FROM user_activity WHERE item_id IS NOT NULL GROUP BY item_id
) WHERE rank <= 10
"""


def normalize_activity(spark: SparkSession, base: str) -> DataFrame:
    """Every activity row with its display action and a repeatable session id."""
    return act.normalize_activity(Tables(spark, base).user_activity)


NORMALIZE_ACTIVITY_SQL = r"""
SELECT activity_id, user_id, item_id, activity_type,
       CASE WHEN activity_type IS NULL THEN NULL ELSE array_to_string(list_transform(
         regexp_extract_all(replace(activity_type, '_', ' '), '(\p{L}+|[^\p{L}]+)'),
         lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END AS action,
       coalesce(nullif(session_id, ''), 'sess_' || substr(md5(CAST(activity_id AS VARCHAR)), 1, 8)) AS session_id,
       activity_metadata AS metadata, created_at
FROM user_activity
"""


def activity_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each user's 50 newest actions with parsed metadata and the listing involved."""
    t = Tables(spark, base)
    return act.activity_feed(t.user_activity, t.marketplace_items, limit=50)


def flag_saved(spark: SparkSession, base: str) -> DataFrame:
    """For every user and listing they viewed, whether it is on their wishlist."""
    t = Tables(spark, base)
    return act.flag_saved(act.viewed_pairs(t.user_activity), t.item_saved)


FLAG_SAVED_SQL = """
SELECT p.user_id, p.item_id, EXISTS (SELECT 1 FROM item_saved s WHERE s.user_id = p.user_id AND s.item_id = p.item_id) AS saved
FROM (SELECT DISTINCT user_id, item_id FROM user_activity
      WHERE activity_type = 'view_item' AND user_id IS NOT NULL AND item_id IS NOT NULL) p
"""


def user_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly retention of each cohort of new users."""
    t = Tables(spark, base)
    return act.user_retention(t.user_accounts, t.user_activity)


USER_RETENTION_SQL = """
WITH joined AS (SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS cohort FROM user_accounts WHERE created_at IS NOT NULL),
active AS (SELECT cohort, CAST(date_trunc('month', a.created_at) AS DATE) AS month, count(DISTINCT user_id) AS active
           FROM joined JOIN user_activity a USING (user_id) WHERE a.created_at IS NOT NULL GROUP BY ALL),
cohorts AS (SELECT cohort, count(*) AS users FROM joined GROUP BY 1),
spans AS (SELECT cohort, users, unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month FROM cohorts)
SELECT s.cohort, CAST(s.month AS DATE) AS month, s.users, coalesce(a.active, 0) AS active
FROM spans s LEFT JOIN active a ON a.cohort = s.cohort AND a.month = s.month
"""
