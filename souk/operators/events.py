"""Operators over decoded bus events: counters, views, chat frames, notifications and e-mail.

They take the output of ``souk.sources.bus.decode_events`` (or raw records)
and are written with streaming in mind: each is a per-record projection or a
keyed aggregation, so the same code runs on a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.functions.text import conversation_id, none_text, strip_unicode
from souk.sources.bus import one_per_record, with_parsed

#: Routes of notification jobs.
ROUTES = ("message_received", "item_sold")


def business_counters(events: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Records per event kind in fixed UTC windows, with a running total per kind."""
    counts = (events.where(F.col("ts").isNotNull())
              .groupBy(F.window("ts", interval).start.alias("window_start"), "kind")
              .agg(F.count(F.lit(1)).alias("records")))
    # One row per window and kind: far fewer rows than records.
    w = (Window.partitionBy("kind").orderBy("window_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "kind", "records",
                         F.sum("records").over(w).alias("cumulative"))


def item_views(events: DataFrame, interval: str | None = None, time_col: str = "ts") -> DataFrame:
    """``(item_id, views)`` from valid item-viewed events, one per record.

    With ``interval`` (e.g. ``"1 hour"``) views are counted per tumbling
    window of ``time_col`` as well, with a ``window_start`` column.
    """
    views = events.where((F.col("kind") == "item_viewed") & F.col("valid") & F.col("item_id").isNotNull())
    keys = ["item_id"]
    if interval:
        views = views.withColumn("window_start", F.window(time_col, interval).start.cast("timestamp_ntz"))
        keys = ["window_start", "item_id"]
    return views.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def apply_view_counts(items: DataFrame, events: DataFrame) -> DataFrame:
    """Stored views counter (NULL as 0) plus the views of each active listing."""
    views = item_views(events)
    added = F.when(F.col("is_active"), F.coalesce(F.col("views"), F.lit(0))).otherwise(F.lit(0))
    return (items.join(views, "item_id", "left")
            .select("item_id", (F.coalesce(F.col("views_count"), F.lit(0)) + added).cast("bigint").alias("views_count")))


def _chat_frames(records: DataFrame) -> DataFrame:
    df = with_parsed(one_per_record(records.where(F.col("channel").startswith("chat:")))).where(F.col("valid"))
    v = F.col("_v")
    text = F.when(J.field_is_string(v, "text"), strip_unicode(J.field(v, "text")))
    return df.select("record_id", J.field(v, "sender_id").alias("sender_id"),
                     J.field(v, "receiver_id").alias("receiver_id"), J.field(v, "item_id", "bigint").alias("item_id"),
                     text.alias("message_text"), "ts")


def clean_chat_messages(records: DataFrame) -> DataFrame:
    """Chat frames with stripped text; frames whose text is missing, not text or empty are dropped."""
    return (_chat_frames(records).where(F.col("message_text").isNotNull() & (F.col("message_text") != ""))
            .select("record_id", "sender_id", "receiver_id", "item_id", "message_text"))


def chat_ingest(records: DataFrame) -> DataFrame:
    """Clean chat frames that name both users and the listing, keyed by conversation."""
    df = _chat_frames(records).where(
        F.col("message_text").isNotNull() & (F.col("message_text") != "") & F.col("sender_id").isNotNull()
        & F.col("receiver_id").isNotNull() & F.col("item_id").isNotNull())
    return df.select("record_id", "sender_id", "receiver_id", "item_id", "message_text", F.col("ts").alias("sent_at"),
                     conversation_id(F.col("item_id"), F.col("sender_id"), F.col("receiver_id")).alias("conversation_id"))


def route_notifications(records: DataFrame, preview_chars: int = 50) -> DataFrame:
    """Queue jobs split into ``message_received``, ``item_sold``, ``unknown`` and ``failed`` routes."""
    return _routed(records, preview_chars).drop("_seller_email")


def _routed(records: DataFrame, preview_chars: int) -> DataFrame:
    df = with_parsed(one_per_record(records.where(F.col("source") == "rabbitmq")))
    v = F.col("_v")
    typ = J.field(v, "type")
    route = (F.when(~F.col("valid"), F.lit("failed"))
             .when(typ.isin(*ROUTES), typ)
             .otherwise(F.lit("unknown")))
    ok = F.col("valid")
    preview = F.when(route == "message_received",
                     F.substring(F.coalesce(J.field(v, "preview"), F.lit("")), 1, preview_chars))
    return df.select("record_id", route.alias("route"), F.when(ok, J.field(v, "seller_id")).alias("seller_id"),
                     F.when(ok, J.field(v, "buyer_id")).alias("buyer_id"),
                     F.when(ok, J.field(v, "item_id", "bigint")).alias("item_id"), preview.alias("preview"),
                     F.when(ok, J.field(v, "seller_email")).alias("_seller_email"), "value")


def notification_dispatch(records: DataFrame, users: DataFrame, preview_chars: int = 50) -> DataFrame:
    """Routed jobs with the recipient's address: the job's own e-mail, else the seller's account."""
    jobs = _routed(records, preview_chars)
    u = users.select(F.col("user_id").alias("_uid"), F.col("email").alias("_email"))
    df = jobs.join(u, jobs["seller_id"] == u["_uid"], "left")
    to = F.when(F.col("route") != "failed",
                F.coalesce(F.nullif(F.col("_seller_email"), F.lit("")), F.col("_email")))
    return df.select("record_id", "route", "seller_id", "buyer_id", "item_id", "preview", to.alias("to_email"))


def split_routes(routed: DataFrame) -> dict[str, DataFrame]:
    """Delivered jobs (to be stored partitioned by route) and failed jobs with their raw value."""
    return {"jobs": routed.where(F.col("route") != "failed").drop("value"),
            "rejects": routed.where(F.col("route") == "failed").select("record_id", "value")}


def html_escape(col):
    """Escape text for HTML: ``& < > " '`` become entities (``&`` first)."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def email_outbox(records: DataFrame, users: DataFrame, brand: str = "Market", template: str = "plain") -> DataFrame:
    """Seller notification e-mails ``(to, subject, body)`` of Redis message-sent events; nothing is sent.

    ``template="plain"`` writes the text body. ``template="html"`` writes an
    HTML body with every user-supplied value escaped, and leaves out the item
    line when the event carries no item.
    """
    if template not in ("plain", "html"):
        raise ValueError(f"unknown template {template!r}")
    df = with_parsed(one_per_record(records.where(F.col("source") == "redis")))
    kind = F.substring_index(F.col("channel"), ":", -1)
    df = df.where(F.col("valid") & (kind == "message_sent") & ~F.col("channel").startswith("chat:"))
    v = F.col("_v")
    df = df.select("record_id", J.field(v, "seller_id").alias("seller_id"), J.field(v, "buyer_id").alias("buyer_id"),
                   J.field(v, "item_id", "bigint").alias("item_id"),
                   F.coalesce(J.field(v, "subject"), F.lit("Marketplace message")).alias("_subject"),
                   F.coalesce(J.field(v, "message"), F.lit("")).alias("_message"))
    u = users.select(F.col("user_id").alias("_uid"), F.col("email").alias("to"))
    df = df.join(u, df["seller_id"] == u["_uid"], "left")
    subject = F.concat(F.lit(f"[{brand}] New message: "), F.col("_subject"))
    if template == "plain":
        body = F.concat(F.lit("Item: "), none_text(F.col("item_id")), F.lit("\nFrom buyer: "),
                        none_text(F.col("buyer_id")), F.lit("\n\n"), F.col("_subject"), F.lit("\n\n"),
                        F.col("_message"))
    else:
        item_line = F.when(F.col("item_id").isNotNull(),
                           F.concat(F.lit("<p>Item: "), F.col("item_id").cast("string"), F.lit("</p>"))).otherwise("")
        body = F.concat(F.lit(f"<h2>{brand}</h2>"), item_line, F.lit("<p>From buyer: "),
                        html_escape(none_text(F.col("buyer_id"))), F.lit("</p><h3>"), html_escape(F.col("_subject")),
                        F.lit("</h3><p>"), html_escape(F.col("_message")), F.lit("</p>"))
    return df.select("record_id", "to", subject.alias("subject"), body.alias("body"))
