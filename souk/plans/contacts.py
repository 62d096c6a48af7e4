"""Contact-request jobs: validation, listing check, daily quota and the full request path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import contacts as con
from souk.sources.tables import Tables


def validate_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Length checks of every contact request's subject and message."""
    return con.validate_contacts(Tables(spark, base).contact_requests)


_REQ = "(SELECT DISTINCT * FROM contact_requests)"
_REASON = ("CASE WHEN subject IS NULL OR length(subject) < 5 THEN 'subject_too_short' "
           "WHEN message IS NULL OR length(message) < 20 THEN 'message_too_short' END")

VALIDATE_CONTACTS_SQL = f"""
SELECT seq, ({_REASON}) IS NULL AS valid, {_REASON} AS reason FROM {_REQ}
"""


def require_active_item(spark: SparkSession, base: str) -> DataFrame:
    """Whether each contact request names an existing active listing."""
    t = Tables(spark, base)
    return con.require_active_item(t.contact_requests, t.marketplace_items)


def require_active_item_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Accepted and rejected requests as two tables."""
    t = Tables(spark, base)
    return con.split_by_active_item(t.contact_requests, t.marketplace_items)


REQUIRE_ACTIVE_ITEM_SQL = f"""
SELECT r.seq, r.item_id, EXISTS (SELECT 1 FROM marketplace_items m WHERE m.item_id = r.item_id AND m.is_active) AS accepted
FROM {_REQ} r
"""


def daily_contact_quota(spark: SparkSession, base: str) -> DataFrame:
    """The first five valid attempts per buyer, listing and UTC day are admitted."""
    return con.daily_contact_quota(Tables(spark, base).contact_requests, limit=5)


DAILY_CONTACT_QUOTA_SQL = f"""
SELECT seq, buyer_id, item_id, day, CAST(attempt AS INTEGER) AS attempt, attempt <= 5 AS admitted,
       CAST(CASE WHEN attempt > 5 THEN 86400 END AS INTEGER) AS retry_after_s
FROM (
  SELECT *, CAST(ts AS DATE) AS day,
         row_number() OVER (PARTITION BY buyer_id, item_id, CAST(ts AS DATE) ORDER BY ts, seq) AS attempt
  FROM {_REQ} WHERE ({_REASON}) IS NULL
)
"""


def process_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Verdict of every contact request with the message text of accepted ones."""
    t = Tables(spark, base)
    return con.process_contacts(t.contact_requests, t.marketplace_items, t.user_accounts)


_VERDICTS_SQL = f"""
WITH r AS {_REQ},
live AS (SELECT item_id, seller_id FROM marketplace_items
         WHERE is_active AND seller_id IN (SELECT user_id FROM user_accounts)),
p AS (SELECT r.*, l.seller_id,
             coalesce({_REASON}, CASE WHEN l.item_id IS NULL THEN 'item_unavailable' END) AS pre
      FROM r LEFT JOIN live l ON l.item_id = r.item_id),
q AS (SELECT seq, row_number() OVER (PARTITION BY buyer_id, item_id, CAST(ts AS DATE) ORDER BY ts, seq) AS attempt
      FROM p WHERE pre IS NULL),
v AS (SELECT p.*, coalesce(pre, CASE WHEN q.attempt > 5 THEN 'quota_exceeded' END, 'accepted') AS status
      FROM p LEFT JOIN q USING (seq))
"""

PROCESS_CONTACTS_SQL = _VERDICTS_SQL + """
SELECT seq, buyer_id, item_id, status,
       CASE WHEN status = 'accepted' THEN seller_id END AS receiver_id,
       CASE WHEN status = 'accepted' THEN 'Subject: ' || subject || chr(10) || chr(10) || message END AS message_text
FROM v
"""


def contact_seller(spark: SparkSession, base: str) -> DataFrame:
    """Verdicts of every contact request, with new message ids for accepted ones."""
    return contact_seller_outputs(spark, base)["verdicts"]


def contact_seller_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Verdicts, new messages, message-sent events, notification jobs and rejects."""
    t = Tables(spark, base)
    return con.contact_seller(t.contact_requests, t.marketplace_items, t.user_accounts, t.marketplace_messages)


CONTACT_SELLER_SQL = _VERDICTS_SQL + """,
a AS (SELECT seq, (SELECT max(message_id) FROM marketplace_messages) + row_number() OVER (ORDER BY ts, seq) AS message_id
      FROM v WHERE status = 'accepted')
SELECT v.seq, v.buyer_id, v.item_id, v.status,
       CASE WHEN status = 'accepted' THEN seller_id END AS receiver_id,
       a.message_id,
       CASE WHEN status = 'accepted' THEN 'Subject: ' || subject || chr(10) || chr(10) || message END AS message_text
FROM v LEFT JOIN a USING (seq)
"""
