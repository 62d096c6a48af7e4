"""Constraint findings and quarantining loads against a row-by-row check in Python."""

from __future__ import annotations

from collections import Counter

import pytest

from souk.operators import quality as q
from souk.sources.tables import SNAPSHOT_TABLES, Tables
from tests.conftest import data_dir


#: Every rule of the relational schema, written out: length and range rules carry their limit.
RULES = {
    "user_accounts": "not_null:account_id not_null:user_id not_null:email not_null:name length:user_id:255 length:email:255 "
                     "length:name:255 length:city:100 length:state:100 length:phone:50 unique:account_id unique:user_id unique:email",
    "marketplace_items": "not_null:item_id not_null:seller_id not_null:title not_null:price length:seller_id:255 length:title:255 "
                         "length:category:100 length:condition:50 length:city:100 length:state:100 range:price:100000000 "
                         "unique:item_id fk:seller_id:user_accounts",
    "item_images": "not_null:image_id not_null:item_id not_null:image_url unique:image_id fk:item_id:marketplace_items",
    "item_vectors": "not_null:item_id not_null:embedding unique:item_id fk:item_id:marketplace_items",
    "item_saved": "not_null:save_id not_null:user_id not_null:item_id length:user_id:255 unique:save_id unique:user_id,item_id "
                  "fk:user_id:user_accounts fk:item_id:marketplace_items",
    "marketplace_messages": "not_null:message_id not_null:sender_id not_null:receiver_id not_null:item_id not_null:message_text "
                            "length:sender_id:255 length:receiver_id:255 unique:message_id fk:sender_id:user_accounts "
                            "fk:receiver_id:user_accounts fk:item_id:marketplace_items",
    "user_activity": "length:user_id:255 length:action:255 length:session_id:255 length:activity_type:50 length:ip_address:45 "
                     "length:user_agent:500 unique:{first} fk:user_id:user_accounts fk:item_id:marketplace_items",
}
PARENT_KEY = {"user_accounts": "user_id", "marketplace_items": "item_id"}


def _python_findings(rows: dict[str, list[dict]]) -> set[tuple]:
    found = set()
    for name, table in rows.items():
        first = next(iter(table[0]))
        for rule in RULES[name].format(first=first).split():
            kind, column, *limit = rule.split(":")
            columns = column.split(",")
            if any(c not in table[0] for c in columns):
                continue
            keys = [tuple(r[c] for c in columns) for r in table]
            times = Counter(k for k in keys if kind == "unique" and None not in k)
            parents = {r[PARENT_KEY[limit[0]]] for r in rows[limit[0]]} if kind == "fk" else ()
            broken = {"not_null": lambda k: k[0] is None, "unique": lambda k: times[k] > 1,
                      "length": lambda k: k[0] is not None and len(k[0]) > int(limit[0]),
                      "range": lambda k: k[0] is not None and abs(k[0]) >= int(limit[0]),
                      "fk": lambda k: k[0] is not None and k[0] not in parents}[kind]
            found |= {(name, None if r[first] is None else str(r[first]), f"{kind}:{column}")
                      for r, k in zip(table, keys) if broken(k)}
    return found


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_findings_and_load_report(spark, scale):
    t = Tables(spark, data_dir(scale))
    tables = {n: t[n] for n in SNAPSHOT_TABLES}
    rows = {n: [r.asDict() for r in df.collect()] for n, df in tables.items()}
    expected = _python_findings(rows)
    got = {tuple(r) for r in q.check_constraints(tables).collect()}
    assert got == expected
    report = {r["table_name"]: r for r in q.snapshot_load(tables)["report"].collect()}
    for n in SNAPSHOT_TABLES:
        r = report[n]
        assert r["rows_read"] == len(rows[n]) == r["rows_clean"] + r["rows_quarantined"]


def test_clean_snapshot_passes_except_fk_to_quarantined(spark):
    t = Tables(spark, data_dir("odd"))
    tables = {n: t[n] for n in SNAPSHOT_TABLES}
    out = q.snapshot_load(tables)
    clean = {n: out[f"clean/{n}"] for n in SNAPSHOT_TABLES}
    again = q.check_constraints(clean).collect()
    assert all(r["rule"].startswith("fk:") for r in again)
