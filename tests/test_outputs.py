"""Job outputs: idempotent outbox appends and partitioned writes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from souk.plans import io, messaging, quality
from tests.conftest import data_dir


def test_outbox_gets_each_job_once(spark, tmp_path):
    base = data_dir("sf0.001")
    outbox = str(tmp_path / "outbox")
    first = messaging.notification_jobs_to_outbox(spark, base, outbox).count()
    again = messaging.notification_jobs_to_outbox(spark, base, outbox).count()
    stored = spark.read.parquet(outbox)
    assert again == 0 and stored.count() == first == stored.select("message_id").distinct().count()


def test_write_outputs_partitions_and_refuses_overwrite(spark, tmp_path):
    base = data_dir("sf0.001")
    paths = io.write_outputs(quality.assign_shards_outputs(spark, base), str(tmp_path / "shards"))
    assert any(p.startswith("shard=") for p in os.listdir(paths[0]))
    try:
        io.write_outputs(quality.assign_shards_outputs(spark, base), str(tmp_path / "shards"))
        raise AssertionError("overwrote an existing output")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "PATH_ALREADY_EXISTS" in str(exc)


def test_html_outbox_escapes_user_text(spark):
    from souk.operators import events as ev
    # made-up bus record with markup in the subject and message
    rec = spark.createDataFrame(
        [(1, "redis", "mkt:events:message_sent", None,
          '{"seller_id": "u1", "buyer_id": "u2", "item_id": 7, "subject": "<b>hi</b>", "message": "a & b"}', None)],
        "record_id long, source string, channel string, key string, value string, ts timestamp_ntz")
    users = spark.createDataFrame([("u1", "s@example.com")], "user_id string, email string")
    row = ev.email_outbox(rec, users, brand="Market", template="html").first()
    assert row["to"] == "s@example.com" and "&lt;b&gt;hi&lt;/b&gt;" in row["body"] and "a &amp; b" in row["body"]
    plain = ev.email_outbox(rec, users).first()
    assert plain["body"] == "Item: 7\nFrom buyer: u2\n\n<b>hi</b>\n\na & b"


def test_event_text_is_the_same_in_every_session_zone(spark):
    from souk.functions.text import iso_timestamp
    before = spark.conf.get("spark.sql.session.timeZone")
    rows = "SELECT explode(array(timestamp_ntz'2025-03-09 02:30:00', timestamp_ntz'2025-03-09 02:30:00.5')) AS ts"
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            texts = [r[0] for r in spark.sql(rows).select(iso_timestamp(F.col("ts"))).collect()]
            assert texts == ["2025-03-09T02:30:00", "2025-03-09T02:30:00.500000"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
