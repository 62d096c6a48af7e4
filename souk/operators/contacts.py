"""Contact-the-seller requests: validation, listing check, daily quota and verdicts.

Requests arrive as a change log in which a redelivered row repeats its
``seq``; every operator here takes one row per ``seq`` first. The quota counts
attempts per ``(buyer, item, UTC day)`` in ``(ts, seq)`` order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.ids import minute_bucket, sequential_ids

SUBJECT_MIN = 5
MESSAGE_MIN = 20
DAILY_LIMIT = 5
RETRY_AFTER_S = 86400


def one_per_seq(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in ``seq`` are identical.

    A plain ``distinct`` is deterministic, so Spark can reuse its shuffle
    wherever the deduplicated log is read twice.
    """
    return log.distinct()


def validation_reason(subject: Column, message: Column) -> Column:
    """First failed length rule (code points, no trimming), NULL when both pass."""
    return (F.when(subject.isNull() | (F.length(subject) < SUBJECT_MIN), F.lit("subject_too_short"))
            .when(message.isNull() | (F.length(message) < MESSAGE_MIN), F.lit("message_too_short")))


def validate_contacts(requests: DataFrame) -> DataFrame:
    """``(seq, valid, reason)`` for every request."""
    reason = validation_reason(F.col("subject"), F.col("message"))
    return one_per_seq(requests).select("seq", reason.isNull().alias("valid"), reason.alias("reason"))


def require_active_item(requests: DataFrame, items: DataFrame) -> DataFrame:
    """``accepted`` is true when the request names an existing active listing."""
    live = items.where(F.col("is_active")).select(F.col("item_id").alias("_iid")).distinct()
    r = one_per_seq(requests).select("seq", "item_id")
    return (r.join(live, r["item_id"] == live["_iid"], "left")
            .select("seq", "item_id", F.col("_iid").isNotNull().alias("accepted")))


def split_by_active_item(requests: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Accepted and rejected requests as two outputs (semi and anti join)."""
    live = items.where(F.col("is_active")).select("item_id")
    r = one_per_seq(requests)
    return {"accepted": r.join(live, "item_id", "left_semi"),
            "rejected": r.join(live, "item_id", "left_anti")}


def attempt_numbers(df: DataFrame, name: str = "attempt") -> DataFrame:
    """Number rows per ``(buyer, item, UTC day)`` by ``(ts, seq)``.

    Counted per minute and offset by the earlier minutes' counts, so a burst
    of attempts by one buyer on one listing is still numbered in parallel.
    """
    return sequential_ids(df.withColumn("day", F.to_date("ts")), [F.col("ts"), F.col("seq")], minute_bucket("ts"), 0,
                          name=name, partition_by=["buyer_id", "item_id", "day"]).withColumn(
        name, F.col(name).cast("int"))


def number_attempts(df: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Number attempts per ``(buyer, item, UTC day)`` by ``(ts, seq)`` and admit the first ``limit``."""
    return attempt_numbers(df).withColumn("admitted", F.col("attempt") <= F.lit(limit))


def daily_contact_quota(requests: DataFrame, limit: int = DAILY_LIMIT, refund_failed_email: bool = False) -> DataFrame:
    """Admit the first ``limit`` valid attempts per buyer, listing and UTC day.

    Invalid attempts use no quota and give no row. With
    ``refund_failed_email`` an attempt whose notice e-mail failed
    (``email_ok = false``) gives its slot back: an attempt is admitted when
    fewer than ``limit`` earlier attempts that day were delivered.
    """
    valid = one_per_seq(requests).where(validation_reason(F.col("subject"), F.col("message")).isNull())
    df = number_attempts(valid, limit)
    if refund_failed_email:
        # While fewer than ``limit`` earlier attempts were delivered, every
        # earlier attempt was admitted, so counting delivered rows among all
        # earlier ones gives the refunded counter; once it reaches the limit
        # it can only grow and every later attempt is rejected.
        w = (Window.partitionBy("buyer_id", "item_id", "day").orderBy("ts", "seq")
             .rowsBetween(Window.unboundedPreceding, -1))
        delivered = F.when(F.coalesce(F.col("email_ok"), F.lit(True)), 1).otherwise(0)
        used = F.coalesce(F.sum(delivered).over(w), F.lit(0))
        df = df.withColumn("admitted", used < F.lit(limit))
    return df.select("seq", "buyer_id", "item_id", "day", "attempt", "admitted",
                     F.when(~F.col("admitted"), F.lit(RETRY_AFTER_S)).cast("int").alias("retry_after_s"))


def contact_verdicts(requests: DataFrame, items: DataFrame, users: DataFrame,
                     limit: int = DAILY_LIMIT) -> DataFrame:
    """Status of every request: validation, then listing and seller, then quota.

    A request reaching the quota check counts against it; invalid requests
    and unavailable listings use none. Accepted rows carry the seller as
    ``receiver_id`` and the composed message text.
    """
    r = one_per_seq(requests)
    sellers = users.select(F.col("user_id").alias("_uid")).distinct()
    live = (items.where(F.col("is_active")).select(F.col("item_id").alias("_iid"), F.col("seller_id").alias("_seller"))
            .join(sellers, F.col("_seller") == F.col("_uid"), "left_semi"))
    df = r.join(live, r["item_id"] == live["_iid"], "left")
    reason = validation_reason(F.col("subject"), F.col("message"))
    df = df.withColumn("_pre", F.coalesce(reason, F.when(F.col("_iid").isNull(), F.lit("item_unavailable"))))
    eligible = attempt_numbers(df.where(F.col("_pre").isNull()), "_attempt").select("seq", "_attempt")
    out = df.join(eligible, "seq", "left")
    status = F.coalesce(F.col("_pre"), F.when(F.col("_attempt") > F.lit(limit), F.lit("quota_exceeded")),
                        F.lit("accepted"))
    accepted = status == "accepted"
    text = F.concat(F.lit("Subject: "), F.col("subject"), F.lit("\n\n"), F.col("message"))
    return out.select("seq", "ts", "buyer_id", "item_id", status.alias("status"),
                      F.when(accepted, F.col("_seller")).alias("receiver_id"),
                      F.when(accepted, text).alias("message_text"), "subject", "message")


def process_contacts(requests: DataFrame, items: DataFrame, users: DataFrame,
                     limit: int = DAILY_LIMIT) -> DataFrame:
    """One verdict per request with the message text for accepted ones; nothing is written."""
    return contact_verdicts(requests, items, users, limit).select(
        "seq", "buyer_id", "item_id", "status", "receiver_id", "message_text")


def contact_seller(requests: DataFrame, items: DataFrame, users: DataFrame, messages: DataFrame,
                   limit: int = DAILY_LIMIT) -> dict[str, DataFrame]:
    """Verdicts plus the rows the request path writes.

    Accepted requests become messages whose ids continue after the largest
    stored ``message_id`` in ``(ts, seq)`` order. Returns ``verdicts`` (one
    row per request), ``messages`` (rows to append), ``events`` (message-sent
    records), ``jobs`` (notification jobs with the seller's e-mail and name)
    and ``rejects`` (requests with their reason).
    """
    from souk.operators.messaging import message_sent_value

    v = contact_verdicts(requests, items, users, limit)
    start = messages.agg(F.max("message_id")).scalar()
    acc = sequential_ids(v.where(F.col("status") == "accepted"), [F.col("ts"), F.col("seq")],
                         minute_bucket("ts"), start, name="message_id")
    verdicts = v.join(acc.select("seq", "message_id"), "seq", "left").select(
        "seq", "buyer_id", "item_id", "status", "receiver_id", "message_id", "message_text")
    new_messages = acc.select("message_id", F.col("buyer_id").alias("sender_id"), "receiver_id", "item_id",
                              "message_text", F.col("ts").alias("sent_at"), F.lit(False).alias("is_read"))
    events = new_messages.select(
        "message_id", F.lit("mkt.message.sent").alias("topic"), F.nullif("sender_id", F.lit("")).alias("key"),
        message_sent_value(F.col("sender_id"), F.col("receiver_id"), F.col("item_id"), F.col("sent_at")).alias("value"))
    u = users.select(F.col("user_id").alias("_uid"), F.col("email").alias("seller_email"),
                     F.col("name").alias("seller_name"))
    jobs = (new_messages.join(u, F.col("receiver_id") == F.col("_uid"), "left")
            .select("message_id", F.lit("message_received").alias("type"), F.col("receiver_id").alias("seller_id"),
                    F.col("sender_id").alias("buyer_id"), "item_id",
                    F.substring("message_text", 1, 100).alias("preview"), "seller_email", "seller_name"))
    rejects = v.where(F.col("status") != "accepted").select("seq", "buyer_id", "item_id",
                                                             F.col("status").alias("reason"))
    return {"verdicts": verdicts, "messages": new_messages, "events": events, "jobs": jobs, "rejects": rejects}
