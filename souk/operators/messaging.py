"""Inboxes, conversations, unread counts and message-derived records.

Per-user pages use ``row_number`` filtered against a literal bound, which
Spark plans as a window group limit: each map task keeps only its top rows per
key before the shuffle, so a huge inbox never travels whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.ids import sequential_ids
from souk.functions.text import conversation_id, iso_timestamp, preview

#: Topic of message-sent events on the event bus, and the mapping of kinds to topics.
MESSAGE_SENT_TOPIC = "mkt.message.sent"
KIND_TOPICS = {
    "item_viewed": "mkt.item.viewed",
    "item_saved": "mkt.item.saved",
    "message_sent": "mkt.message.sent",
    "user_login": "mkt.user.login",
}


def inbox_order() -> list[Column]:
    """Newest first with NULL first, then message id."""
    return [F.col("sent_at").desc_nulls_first(), F.col("message_id").asc()]


def unread_counts(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Unread (``is_read = false``) messages per user account; 0 when none."""
    counts = (messages.where(F.col("is_read") == F.lit(False))
              .groupBy(F.col("receiver_id").alias("user_id")).agg(F.count(F.lit(1)).alias("unread")))
    return (users.select("user_id").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread")))


def with_conversation(messages: DataFrame) -> DataFrame:
    """Add ``user_a`` / ``user_b``: the smaller and larger of sender and receiver."""
    return messages.withColumn("user_a", F.least("sender_id", "receiver_id")).withColumn(
        "user_b", F.greatest("sender_id", "receiver_id"))


def conversation_history(messages: DataFrame, limit: int | None = None) -> DataFrame:
    """Every conversation's messages, oldest first (NULL last), numbered from 1.

    Positions are counted per hour of ``sent_at`` and offset by the earlier
    hours' counts, so even a conversation holding a large share of all
    messages is numbered by many tasks. With ``limit`` only the first
    positions are kept, which Spark computes as a window group limit.
    """
    order = [F.col("sent_at").asc_nulls_last(), F.col("message_id").asc()]
    conv = ["item_id", "user_a", "user_b"]
    df = with_conversation(messages)
    if limit is not None:
        w = Window.partitionBy(*conv).orderBy(*order)
        df = (df.withColumn("position", F.row_number().over(w).cast("int"))
              .where(F.col("position") <= F.lit(limit)))
    else:
        df = sequential_ids(df, order, F.substring(F.col("sent_at").cast("string"), 1, 13), 0, name="position", partition_by=conv,
                            bucket_nulls_last=True).withColumn("position", F.col("position").cast("int"))
    return df.select("item_id", "user_a", "user_b", "position", "message_id", "sender_id",
                     "receiver_id", "message_text", "sent_at", "is_read")


def chat_backlog(messages: DataFrame, limit: int = 50) -> DataFrame:
    """The oldest ``limit`` messages of every conversation, without read flags."""
    return conversation_history(messages, limit).drop("is_read")


def inbox_page(messages: DataFrame, skip: int = 0, limit: int = 20) -> DataFrame:
    """Rows skip+1..skip+limit of every receiver's inbox, newest first."""
    w = Window.partitionBy("receiver_id").orderBy(*inbox_order())
    return (messages.withColumn("rank", F.row_number().over(w).cast("int"))
            .where((F.col("rank") > F.lit(skip)) & (F.col("rank") <= F.lit(skip + limit)))
            .select("receiver_id", "rank", "message_id", "sender_id", "item_id", "message_text",
                    "sent_at", "is_read"))


def recent_inbox(messages: DataFrame, recent: int = 100) -> DataFrame:
    """Each receiver's ``recent`` newest messages, with their inbox position ``rn``."""
    w = Window.partitionBy("receiver_id").orderBy(*inbox_order())
    return messages.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= F.lit(recent))


def _latest_key() -> Column:
    # Greatest sent_at wins (NULL oldest); on a tie the message earlier in inbox order.
    return F.struct(F.col("sent_at").isNotNull().alias("has_ts"), F.col("sent_at").alias("ts"),
                    (-F.col("rn")).alias("neg_rn"))


def inbox_threads(messages: DataFrame, recent: int = 100, preview_chars: int = 80) -> DataFrame:
    """Threads of each receiver's newest ``recent`` messages, grouped by listing and sender."""
    inbox = recent_inbox(messages, recent)
    latest = F.max_by(F.struct("message_id", "sent_at", "message_text"), _latest_key())
    threads = inbox.groupBy("receiver_id", "item_id", "sender_id").agg(
        latest.alias("_m"),
        F.count_if(~F.coalesce(F.col("is_read"), F.lit(False))).alias("unread"))
    return threads.select("receiver_id", "item_id", "sender_id", F.col("_m.message_id").alias("message_id"),
                          F.col("_m.sent_at").alias("sent_at"),
                          preview(F.col("_m.message_text"), preview_chars).alias("preview"),
                          F.col("unread").cast("bigint").alias("unread"))


def listing_enquiries(messages: DataFrame, items: DataFrame, recent: int = 100,
                      preview_chars: int = 60) -> DataFrame:
    """Per active listing, each buyer's latest message in the seller's newest ``recent``."""
    inbox = recent_inbox(messages, recent)
    listings = items.where(F.col("is_active")).select(F.col("item_id").alias("_iid"), "seller_id")
    mine = inbox.join(listings, (inbox["item_id"] == listings["_iid"]) &
                      (inbox["receiver_id"] == listings["seller_id"]), "inner")
    latest = F.max_by(F.struct("message_id", "sent_at", "message_text"), _latest_key())
    per_buyer = mine.groupBy("item_id", F.col("sender_id").alias("buyer_id")).agg(latest.alias("_m"))
    return per_buyer.select(
        "item_id", "buyer_id", F.col("_m.message_id").alias("message_id"), F.col("_m.sent_at").alias("sent_at"),
        preview(F.col("_m.message_text"), preview_chars).alias("preview"),
        F.count(F.lit(1)).over(Window.partitionBy("item_id")).alias("buyers"))


def message_sent_value(buyer: Column, seller: Column, item: Column, ts: Column) -> Column:
    """JSON of a message-sent event; NULL fields are written as JSON null."""
    return F.to_json(F.struct(buyer.alias("buyer_id"), seller.alias("seller_id"),
                              item.alias("item_id"), iso_timestamp(ts).alias("ts")),
                     {"ignoreNullFields": "false"})


def topic_for(kind: Column) -> Column:
    """Topic of an event kind; a kind with no mapped topic is its own topic."""
    m = F.create_map(*[x for k, v in KIND_TOPICS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, kind), kind)


def encode_events(messages: DataFrame) -> DataFrame:
    """Every message as a message-sent record ``(topic, key, value)`` for the event bus."""
    return messages.select(
        "message_id", topic_for(F.lit("message_sent")).alias("topic"),
        F.nullif(F.col("sender_id"), F.lit("")).alias("key"),
        message_sent_value(F.col("sender_id"), F.col("receiver_id"), F.col("item_id"),
                           F.col("sent_at")).alias("value"))


def route_conversations(messages: DataFrame) -> DataFrame:
    """Two records per message: its live-chat frame and its message-sent event."""
    conv = conversation_id(F.col("item_id"), F.col("sender_id"), F.col("receiver_id"))
    chat_value = F.to_json(F.struct("message_id", "sender_id", "receiver_id", "item_id",
                                    F.col("message_text").alias("text"),
                                    iso_timestamp(F.col("sent_at")).alias("sent_at")),
                           {"ignoreNullFields": "false"})
    sent_value = message_sent_value(F.col("sender_id"), F.col("receiver_id"), F.col("item_id"), F.col("sent_at"))
    records = F.array(
        F.struct(F.lit("chat").alias("record"), F.concat(F.lit("chat:"), conv).alias("channel"),
                 conv.alias("key"), chat_value.alias("value")),
        F.struct(F.lit("message_sent").alias("record"), F.lit(MESSAGE_SENT_TOPIC).alias("channel"),
                 F.nullif(F.col("sender_id"), F.lit("")).alias("key"), sent_value.alias("value")))
    return (messages.select("message_id", conv.alias("conversation_id"), F.inline(records))
            .select("message_id", "record", "conversation_id", "channel", "key", "value"))


def notification_jobs(messages: DataFrame, users: DataFrame, preview_chars: int = 100) -> DataFrame:
    """One new-message job per message; contact-form messages carry the seller's e-mail and name."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("email").alias("_email"), F.col("name").alias("_name"))
    contact = F.col("message_text").startswith("Subject: ")
    df = messages.join(u, messages["receiver_id"] == u["_uid"], "left")
    return df.select(
        "message_id", F.lit("message_received").alias("type"), F.col("receiver_id").alias("seller_id"),
        F.col("sender_id").alias("buyer_id"), "item_id",
        F.substring("message_text", 1, preview_chars).alias("preview"),
        F.when(contact, F.col("_email")).alias("seller_email"),
        F.when(contact, F.col("_name")).alias("seller_name"))
