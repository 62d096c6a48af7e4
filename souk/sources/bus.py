"""Decode raw event-bus records (Kafka topics, Redis channels, RabbitMQ queues).

Each record's JSON ``value`` is parsed once into a VARIANT; the event kind
comes from the channel (Redis), the topic (Kafka) or the job's ``type``
(RabbitMQ). Records whose value is not a JSON object are kept as rejects
rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions import json as J

#: Kafka topics and the event kinds they carry.
TOPIC_KINDS = {
    "mkt.item.viewed": "item_viewed",
    "mkt.item.saved": "item_saved",
    "mkt.message.sent": "message_sent",
    "mkt.user.login": "user_login",
}

#: Payload fields of the decoded table and their types.
PAYLOAD_FIELDS = (("item_id", "bigint"), ("seller_id", "string"), ("buyer_id", "string"),
                  ("user_id", "string"), ("category", "string"))


def one_per_record(records: DataFrame) -> DataFrame:
    """A redelivered record repeats its ``record_id`` with identical content; keep one.

    A stream remembers every id it has seen, since a watermark would drop
    records that arrive late; keep that state in RocksDB on a long-lived stream.
    """
    return records.dropDuplicates(["record_id"]) if records.isStreaming else records.distinct()


def event_kind(source: Column, channel: Column, v: Column, valid: Column) -> Column:
    """Kind of an event from where it was seen and, for queue jobs, its ``type`` field."""
    topic_map = F.create_map(*[x for k, v_ in TOPIC_KINDS.items() for x in (F.lit(k), F.lit(v_))])
    redis_kind = F.when(channel.startswith("chat:"), F.lit("chat")).otherwise(F.substring_index(channel, ":", -1))
    job_kind = F.when(valid, F.coalesce(J.field(v, "type"), F.lit("unknown"))).otherwise(F.lit("unknown"))
    return (F.when(source == "redis", redis_kind)
            .when(source == "kafka", F.coalesce(F.try_element_at(topic_map, channel), channel))
            .when(source == "rabbitmq", job_kind)
            .otherwise(channel))


def with_parsed(records: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed value) and ``valid`` (value is a JSON object)."""
    return records.withColumn("_v", J.parse(F.col("value"))).withColumn("valid", J.is_object(F.col("_v")))


def decode_events(raw: DataFrame, keep_value: bool = False) -> DataFrame:
    """Typed events, one per ``record_id``; invalid records have ``valid = false`` and NULL payload."""
    df = with_parsed(one_per_record(raw))
    fields = [F.when(F.col("valid"), J.field(F.col("_v"), name, dtype)).alias(name) for name, dtype in PAYLOAD_FIELDS]
    cols = ["record_id", "source",
            event_kind(F.col("source"), F.col("channel"), F.col("_v"), F.col("valid")).alias("kind"),
            F.nullif(F.col("key"), F.lit("")).alias("key"), "valid", *fields, "ts"]
    if keep_value:
        cols.append("value")
    return df.select(*cols)


def split_events(decoded: DataFrame) -> dict[str, DataFrame]:
    """Valid events (to be stored partitioned by kind) and rejects with their raw value."""
    return {"events": decoded.where(F.col("valid")).drop("value"),
            "rejects": decoded.where(~F.col("valid")).select("record_id", "source", "kind", "key", "ts", "value")}
