"""Texts that are almost JSON objects, in every job that reads JSON."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from souk.functions import json as J
from souk.operators import events
from souk.sources import bus

#: Made-up texts, and whether each is one JSON object and nothing else. % is where a job's own fields go.
TEXTS = [('{%}', True), ('  {%} \n', True), ('{%,"a":1,"a":2}', True), ('{%,"n":null,"in":{"b":[1,2]}}', True),
         ('{%} trailing', False), ('{%}{"b":2}', False), ('{%}}', False), ('{%}]', False), ('{%}#', False), ("{%,'a':1}", False),
         ('{%,"a":1', False), ('{%,a:1}', False), ('{%,"a":NaN}', False), ('[{%}]', False), ('null', False), ('7', False),
         ('"{}"', False), ('', False)]


def _rows(spark, fields: str, channel: str = "c", source: str = "kafka"):
    rows = [(i, source, channel, "k", text.replace("%", fields)) for i, (text, _) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "record_id long, source string, channel string, key string, value string").withColumn(
        "ts", F.lit("2025-05-01").cast("timestamp_ntz"))


OBJECTS = {i for i, (_, whole) in enumerate(TEXTS) if whole}


def test_events_and_routes(spark):
    decoded = bus.decode_events(_rows(spark, '"item_id":5')).collect()
    assert {r.record_id for r in decoded if r.valid} == {r.record_id for r in decoded if r.item_id == 5} == OBJECTS
    jobs = events.route_notifications(_rows(spark, '"type":"item_sold","item_id":5', "notifications", "rabbitmq")).collect()
    assert len(jobs) == len(TEXTS)
    assert {r.record_id for r in jobs if r.route == "failed"} == set(range(len(TEXTS))) - OBJECTS


def test_chat(spark):
    frames = events.clean_chat_messages(_rows(spark, '"text":" hi ","sender_id":"a"', "chat:1", "redis")).collect()
    assert {r.record_id for r in frames} == OBJECTS


@pytest.mark.parametrize("value, kind, result", [("7", "bigint", 7), ('"7"', "bigint", 7), ('"x"', "bigint", None),
                                                 ("null", "string", None), ("1.5", "double", 1.5)])
def test_field_types(spark, value, kind, result):
    df = spark.createDataFrame([(f'{{"a":{value}}}',)], "t string").select(J.field(J.parse(F.col("t")), "a", kind).alias("a"))
    assert df.first().a == result
