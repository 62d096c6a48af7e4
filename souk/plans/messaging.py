"""Messaging jobs: unread counts, inboxes, threads, conversations and message-derived records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import messaging as msg
from souk.sources.tables import Tables

_PREVIEW = "CASE WHEN length({t}) > {n} THEN substr({t}, 1, {n}) || '…' ELSE {t} END"
_ISO = ("CASE WHEN {c} IS NULL THEN NULL WHEN strftime({c}, '%f') = '000000' THEN strftime({c}, '%Y-%m-%dT%H:%M:%S') "
        "ELSE strftime({c}, '%Y-%m-%dT%H:%M:%S.%f') END")


def unread_counts(spark: SparkSession, base: str) -> DataFrame:
    """Unread messages of every user account, 0 for users with none."""
    t = Tables(spark, base)
    return msg.unread_counts(t.marketplace_messages, t.user_accounts)


UNREAD_COUNTS_SQL = """
SELECT u.user_id, coalesce(c.n, 0) AS unread
FROM user_accounts u
LEFT JOIN (SELECT receiver_id, count(*) AS n FROM marketplace_messages WHERE is_read = false GROUP BY 1) c
  ON c.receiver_id = u.user_id
"""


def conversation_history(spark: SparkSession, base: str) -> DataFrame:
    """Full history of every conversation, oldest first."""
    return msg.conversation_history(Tables(spark, base).marketplace_messages)


_CONV_SQL = """
SELECT item_id, least(sender_id, receiver_id) AS user_a, greatest(sender_id, receiver_id) AS user_b,
       CAST(row_number() OVER (PARTITION BY item_id, least(sender_id, receiver_id), greatest(sender_id, receiver_id)
                               ORDER BY sent_at ASC NULLS LAST, message_id) AS INTEGER) AS position,
       message_id, sender_id, receiver_id, message_text, sent_at, is_read
FROM marketplace_messages
"""
CONVERSATION_HISTORY_SQL = _CONV_SQL


def chat_backlog(spark: SparkSession, base: str) -> DataFrame:
    """The oldest 50 messages of every conversation, sent when a chat opens."""
    return msg.chat_backlog(Tables(spark, base).marketplace_messages, limit=50)


CHAT_BACKLOG_SQL = """
SELECT item_id, user_a, user_b, position, message_id, sender_id, receiver_id, message_text, sent_at
FROM (""" + _CONV_SQL + """) WHERE position <= 50
"""


def inbox_page(spark: SparkSession, base: str) -> DataFrame:
    """First page (20) of every user's received messages, newest first."""
    return msg.inbox_page(Tables(spark, base).marketplace_messages, skip=0, limit=20)


INBOX_PAGE_SQL = """
SELECT * FROM (
  SELECT receiver_id,
         CAST(row_number() OVER (PARTITION BY receiver_id ORDER BY sent_at DESC NULLS FIRST, message_id) AS INTEGER) AS rank,
         message_id, sender_id, item_id, message_text, sent_at, is_read
  FROM marketplace_messages
) WHERE rank > 0 AND rank <= 20
"""


def inbox_threads(spark: SparkSession, base: str) -> DataFrame:
    """Each user's newest 100 received messages grouped into listing-and-sender threads."""
    return msg.inbox_threads(Tables(spark, base).marketplace_messages, recent=100)


_INBOX_SQL = """
inbox AS (
  SELECT *, row_number() OVER (PARTITION BY receiver_id ORDER BY sent_at DESC NULLS FIRST, message_id) AS rn
  FROM marketplace_messages
  QUALIFY rn <= 100
)"""

INBOX_THREADS_SQL = "WITH " + _INBOX_SQL + """,
t AS (
  SELECT *,
         row_number() OVER (PARTITION BY receiver_id, item_id, sender_id ORDER BY sent_at DESC NULLS LAST, rn) AS pick,
         count(*) FILTER (WHERE is_read IS NOT TRUE) OVER (PARTITION BY receiver_id, item_id, sender_id) AS unread
  FROM inbox
)
SELECT receiver_id, item_id, sender_id, message_id, sent_at, """ + _PREVIEW.format(t="message_text", n=80) + """ AS preview,
       unread
FROM t WHERE pick = 1
"""


def listing_enquiries(spark: SparkSession, base: str) -> DataFrame:
    """Per active listing, each buyer's latest message found in the seller's newest 100."""
    t = Tables(spark, base)
    return msg.listing_enquiries(t.marketplace_messages, t.marketplace_items, recent=100)


LISTING_ENQUIRIES_SQL = "WITH " + _INBOX_SQL + """,
e AS (
  SELECT i.*, row_number() OVER (PARTITION BY i.item_id, i.sender_id ORDER BY i.sent_at DESC NULLS LAST, i.rn) AS pick
  FROM inbox i JOIN marketplace_items m ON m.item_id = i.item_id AND m.seller_id = i.receiver_id AND m.is_active
)
SELECT item_id, sender_id AS buyer_id, message_id, sent_at, """ + _PREVIEW.format(t="message_text", n=60) + """ AS preview,
       count(*) OVER (PARTITION BY item_id) AS buyers
FROM e WHERE pick = 1
"""


def encode_events(spark: SparkSession, base: str) -> DataFrame:
    """Every stored message as a message-sent event record for the bus."""
    return msg.encode_events(Tables(spark, base).marketplace_messages)


_SENT_VALUE = ("json_object('buyer_id', sender_id, 'seller_id', receiver_id, 'item_id', item_id, 'ts', "
               + _ISO.format(c="sent_at") + ")")

ENCODE_EVENTS_SQL = """
SELECT message_id, 'mkt.message.sent' AS topic, nullif(sender_id, '') AS key, """ + _SENT_VALUE + """::VARCHAR AS value
FROM marketplace_messages
"""


def route_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Every message keyed by conversation, with its chat frame and message-sent record."""
    return msg.route_conversations(Tables(spark, base).marketplace_messages)


_CONV_ID = "CAST(item_id AS VARCHAR) || '_' || least(sender_id, receiver_id) || '_' || greatest(sender_id, receiver_id)"

ROUTE_CONVERSATIONS_SQL = """
SELECT message_id, 'chat' AS record, """ + _CONV_ID + """ AS conversation_id,
       'chat:' || """ + _CONV_ID + """ AS channel, """ + _CONV_ID + """ AS key,
       json_object('message_id', message_id, 'sender_id', sender_id, 'receiver_id', receiver_id,
                   'item_id', item_id, 'text', message_text, 'sent_at', """ + _ISO.format(c="sent_at") + """)::VARCHAR AS value
FROM marketplace_messages
UNION ALL
SELECT message_id, 'message_sent', """ + _CONV_ID + """, 'mkt.message.sent', nullif(sender_id, ''),
       """ + _SENT_VALUE + """::VARCHAR
FROM marketplace_messages
"""


def notification_jobs(spark: SparkSession, base: str) -> DataFrame:
    """One new-message notification job per stored message."""
    t = Tables(spark, base)
    return msg.notification_jobs(t.marketplace_messages, t.user_accounts)


def notification_jobs_to_outbox(spark: SparkSession, base: str, outbox: str) -> DataFrame:
    """Append each message's job to the outbox at ``outbox`` once, however often this runs."""
    from souk.plans.io import append_new
    return append_new(notification_jobs(spark, base), outbox, "message_id")


NOTIFICATION_JOBS_SQL = """
SELECT m.message_id, 'message_received' AS type, m.receiver_id AS seller_id, m.sender_id AS buyer_id, m.item_id,
       substr(m.message_text, 1, 100) AS preview,
       CASE WHEN starts_with(m.message_text, 'Subject: ') THEN u.email END AS seller_email,
       CASE WHEN starts_with(m.message_text, 'Subject: ') THEN u.name END AS seller_name
FROM marketplace_messages m LEFT JOIN user_accounts u ON u.user_id = m.receiver_id
"""
