"""Conversation numbering on a hot conversation, and the activity feed against plain Python."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from souk.operators import messaging as msg


def test_hot_conversation_positions(spark):
    t0 = dt.datetime(2025, 4, 1)
    rows = []
    for i in range(600):
        ts = None if i % 97 == 0 else t0 + dt.timedelta(minutes=(i * 7) % 900)   # ties, NULLs, many hours
        a, b = ("user_a_1", "user_b_2") if i % 3 else ("user_b_2", "user_a_1")
        rows.append((i, a, b, 5, f"m{i}", ts, i % 2 == 0))
    rows.append((1000, "u_self", "u_self", 5, "note to self", t0, None))
    df = spark.createDataFrame(rows, "message_id long, sender_id string, receiver_id string, item_id long, "
                                     "message_text string, sent_at timestamp_ntz, is_read boolean")
    got = {r["message_id"]: (r["user_a"], r["user_b"], r["position"]) for r in msg.conversation_history(df).collect()}
    conv = sorted((r for r in rows if r[0] != 1000), key=lambda r: (r[5] is None, r[5] or t0, r[0]))
    for pos, r in enumerate(conv, start=1):
        assert got[r[0]] == ("user_a_1", "user_b_2", pos)
    assert got[1000] == ("u_self", "u_self", 1)
    backlog = msg.chat_backlog(df, 50).collect()
    assert sorted(r["position"] for r in backlog if r["user_a"] == "user_a_1") == list(range(1, 51))


def _py_metadata(text):
    if text is None or text == "":
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for k, v in obj.items():
        if isinstance(v, str):
            out[k] = v
        elif v is None:
            out[k] = None
        elif isinstance(v, bool):
            out[k] = "true" if v else "false"
        elif isinstance(v, (dict, list)):
            out[k] = json.dumps(v, separators=(",", ":"))
        else:
            out[k] = json.dumps(v)
    return out
