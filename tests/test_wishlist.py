"""Wishlist replay, counters and expiry against the sequential models."""

from __future__ import annotations

import datetime as dt

import pytest

from souk.operators import wishlist as wl
from souk.sources.tables import Tables
from tests import models
from tests.conftest import data_dir


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _inputs(spark, base):
    t = Tables(spark, base)
    items = t.marketplace_items
    active = {r["item_id"] for r in items.where("is_active").select("item_id").collect()}
    saved = [(r["user_id"], r["item_id"]) for r in t.item_saved.select("user_id", "item_id").collect()]
    return t, active, saved, _rows(t.wishlist_events)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_transitions_match_replay(spark, scale):
    t, active, saved, events = _inputs(spark, data_dir(scale))
    expected, _ = models.wishlist_replay(saved, events, active)
    got = wl.wishlist_transitions(t.item_saved, t.wishlist_events, t.marketplace_items).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_save_counts_match_replay(spark, scale):
    t, active, saved, events = _inputs(spark, data_dir(scale))
    transitions, _ = models.wishlist_replay(saved, events, active)
    start = {r["item_id"]: r["saves_count"] for r in t.marketplace_items.collect()}
    expected = models.floored_counts(start, transitions)
    tr = wl.wishlist_transitions(t.item_saved, t.wishlist_events, t.marketplace_items)
    got = {r["item_id"]: r["saves_count"] for r in wl.apply_save_counts(t.marketplace_items, tr).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sync_snapshot_matches_replay(spark, scale):
    t, active, saved, events = _inputs(spark, data_dir(scale))
    _, state = models.wishlist_replay(saved, events, active)
    out = wl.wishlist_sync(t.item_saved, t.wishlist_events, t.marketplace_items)["saved"]
    got = {(r["user_id"], r["item_id"]) for r in out.collect()}
    assert got == {(u, i) for u, s in state.items() for i in s}
    ids = [r["save_id"] for r in out.collect()]
    assert len(ids) == len(set(ids))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expiring_matches_replay(spark, scale):
    t, active, saved, events = _inputs(spark, data_dir(scale))
    as_of, ttl = dt.datetime(2025, 6, 1), dt.timedelta(days=30)
    expected = models.expiring_replay(events, active, as_of, ttl)
    got = wl.expiring_wishlists(t.wishlist_events, t.marketplace_items, as_of, 30).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_hand_written_cases(spark):
    def ts(minute):
        return dt.datetime(2025, 3, 1, 12, minute)

    items = spark.createDataFrame([(1, True, 0), (2, True, 1), (3, False, 5), (4, None, 2)],
                                  "item_id bigint, is_active boolean, saves_count int")
    saved = spark.createDataFrame([("u1", 2, 100, ts(0))], "user_id string, item_id bigint, save_id bigint, saved_at timestamp_ntz")
    ev = [(1, ts(1), "u1", 1, "save"), (1, ts(1), "u1", 1, "save"),   # redelivered copy
          (2, ts(2), "u1", 1, "save"),                                 # repeat save
          (3, ts(3), "u1", 3, "save"),                                 # inactive listing
          (4, ts(3), "u2", 2, "unsave"),                               # unsave before any save
          (5, ts(4), "u1", None, "clear"),                             # clears items 1 and 2
          (6, ts(5), "u1", 2, "unsave"),                               # unsave with the counter at 0
          (7, ts(6), "u1", 1, "save"), (8, ts(6), "u1", 1, "unsave"), (9, ts(7), "u1", 1, "save")]
    events = spark.createDataFrame(ev, "seq bigint, ts timestamp_ntz, user_id string, item_id bigint, op string")
    got = sorted(tuple(r) for r in wl.wishlist_transitions(saved, events, items).collect())
    exp, state = models.wishlist_replay([("u1", 2)], [dict(zip(["seq", "ts", "user_id", "item_id", "op"], e)) for e in ev], {1, 2})
    assert got == sorted(exp)
    assert [d for *_, d in sorted(exp)] == [1, -1, -1, 1, -1, 1]
    counts = {r["item_id"]: r["saves_count"] for r in wl.apply_save_counts(items, wl.wishlist_transitions(saved, events, items)).collect()}
    assert counts == {1: 1, 2: 0, 3: 5, 4: 2}
    out = wl.wishlist_sync(saved, events, items)["saved"].collect()
    assert [(r["user_id"], r["item_id"], r["save_id"], r["saved_at"]) for r in out] == [("u1", 1, 101, ts(7))]
