"""Listing upkeep against one-change-at-a-time replay."""

from __future__ import annotations

import pytest

from souk.operators import listings as ls
from souk.sources.tables import Tables
from tests import models
from tests.conftest import data_dir

COLUMNS = ls.LISTING_COLUMNS


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upkeep_matches_replay(spark, scale):
    t = Tables(spark, data_dir(scale))
    items = [r.asDict() for r in t.marketplace_items.collect()]
    changes = [r.asDict() for r in t.listing_changes.collect()]
    ignored: dict = {}
    expected = models.listing_replay(items, changes, ignored)
    out = ls.listing_upkeep(t.listing_changes, t.marketplace_items, t.item_images, t.item_saved,
                            t.marketplace_messages, t.user_activity)
    got = {r["item_id"]: r.asDict() for r in out["marketplace_items"].collect()}
    assert set(got) == set(expected)
    assert {r["seq"]: r["reason"] for r in out["ignored"].collect()} == ignored
    for k, row in expected.items():
        assert tuple(got[k][c] for c in COLUMNS) == tuple(row[c] for c in COLUMNS), k
    deleted = set(r["item_id"] for r in items) - set(got)
    assert out["item_images"].where(out["item_images"]["item_id"].isin(list(deleted) or [-1])).count() == 0
    nulled = {r["table_name"]: r for r in out["report"].collect()}["user_activity"]["rows_nulled"]
    activity = t.user_activity
    assert nulled == activity.where(activity["item_id"].isin(list(deleted) or [-1])).count()


def test_patch_listings_matches_replay_of_patches_only(spark):
    t = Tables(spark, data_dir("odd"))
    items = [r.asDict() for r in t.marketplace_items.collect()]
    patches = [r.asDict() for r in t.listing_changes.where("op = 'patch'").collect()]
    expected = models.listing_replay(items, patches)
    got = {r["item_id"]: r.asDict() for r in ls.patch_listings(t.listing_changes, t.marketplace_items)["items"].collect()}
    assert {k: tuple(v[c] for c in COLUMNS) for k, v in got.items()} == \
        {k: tuple(v[c] for c in COLUMNS) for k, v in expected.items()}
