"""Seller dashboards: listings, views, saves, enquiries and how fast they are answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.ids import sequential_ids


def _seconds(earlier: str, later: str) -> Column:
    """Seconds between two timestamps without zone, the same in every session zone."""
    gap = F.col(later) - F.col(earlier)
    part = lambda unit: F.extract(F.lit(unit), gap)
    return (part("DAY") * 86400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")).cast("double")


def enquiries(messages: DataFrame, items: DataFrame) -> DataFrame:
    """One row per listing and enquiring user, with ``reply_s``: seconds to the first answer, NULL if none."""
    sellers = items.select("item_id", "seller_id")
    sent = (messages.where(F.col("sent_at").isNotNull() & ~F.col("sender_id").eqNullSafe(F.col("receiver_id")))
            .select("item_id", "sender_id", "receiver_id", "sent_at", "message_id").join(sellers, "item_id"))
    keys = ["seller_id", "item_id", "user_id"]
    place = F.struct("sent_at", "message_id")
    first = (sent.where(F.col("receiver_id") == F.col("seller_id")).withColumnRenamed("sender_id", "user_id")
             .groupBy(*keys).agg(F.min(place).alias("asked")))
    answers = (sent.where(F.col("sender_id") == F.col("seller_id")).withColumnRenamed("receiver_id", "user_id")
               .select(*keys, place.alias("answer")))
    replies = (first.join(answers, keys).where(F.col("answer") > F.col("asked"))
               .groupBy(*keys).agg(F.min("answer.sent_at").alias("replied_at")))
    return (first.join(replies, keys, "left").withColumn("asked_at", F.col("asked.sent_at"))
            .select(*keys, _seconds("asked_at", "replied_at").alias("reply_s")))


def median_per_key(df: DataFrame, key: str, value: str, name: str, bucket: Column) -> DataFrame:
    """Exact median of ``value`` per ``key``; ``bucket``, rising with the value, spreads a large key over tasks."""
    rows = df.where(F.col(value).isNotNull()).select(key, value)
    ranked = sequential_ids(rows, [F.col(value)], bucket, 0, name="_place", partition_by=[key])
    sizes = rows.groupBy(key).agg((F.count(F.lit(1)) / 2).alias("_half"))
    middle = ranked.join(sizes, key).where(F.col("_place").between(F.col("_half"), F.col("_half") + 1))
    return middle.groupBy(key).agg(F.avg(value).alias(name))


def seller_report(items: DataFrame, saved: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per seller over all their listings; counts are 0 and the median NULL when nothing counts."""
    saves = (saved.select("user_id", "item_id").distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("_saves")))
    listings = items.join(saves, "item_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if("is_active").alias("active_listings"),
        F.coalesce(F.sum("views_count"), F.lit(0)).alias("views"), F.coalesce(F.sum("_saves"), F.lit(0)).alias("saves"))
    asked = enquiries(messages, items)
    answers = asked.groupBy("seller_id").agg(F.count(F.lit(1)).alias("enquiries"), F.count("reply_s").alias("answered"))
    median = median_per_key(asked, "seller_id", "reply_s", "median_reply_s", F.floor(F.col("reply_s") / 60))
    return (listings.join(answers, "seller_id", "left").join(median, "seller_id", "left")
            .fillna(0, ["enquiries", "answered"])
            .select("seller_id", "listings", "active_listings", "views", "saves", "enquiries", "answered",
                    "median_reply_s"))


def seller_counters(decoded: DataFrame, items: DataFrame) -> DataFrame:
    """Views, saves and messages that each seller's listings received, from decoded bus events.

    The listing names the seller: a message event names its receiver, who may be the buyer.
    """
    owners = items.select("item_id", F.col("seller_id").alias("owner"))
    events = (decoded.where(F.col("valid") & F.col("kind").isin("item_viewed", "item_saved", "message_sent"))
              .join(owners, "item_id")
              .where((F.col("kind") != "message_sent") | ~F.col("buyer_id").eqNullSafe(F.col("owner"))))
    return events.groupBy(F.col("owner").alias("seller_id")).agg(
        F.count_if(F.col("kind") == "item_viewed").alias("views"),
        F.count_if(F.col("kind") == "item_saved").alias("saves"),
        F.count_if(F.col("kind") == "message_sent").alias("messages"))
