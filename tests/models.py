"""Plain-Python sequential models of the order-dependent operators.

They replay one event at a time, exactly as a request handler would, and
serve as the brute-force check of the set-at-a-time Spark versions.
"""

from __future__ import annotations

import datetime as dt
import math


def one_per_seq(rows, key="seq"):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def wishlist_replay(saved_pairs, events, active_items):
    """Returns (transitions, final state as {user: {item: saved_at_or_None}})."""
    state: dict[str, dict[int, object]] = {}
    for u, i in saved_pairs:
        state.setdefault(u, {})[i] = None
    out = []
    for e in sorted(one_per_seq(events), key=lambda e: (e["ts"], e["seq"])):
        s = state.setdefault(e["user_id"], {})
        op, item = e["op"], e["item_id"]
        if op == "save" and item is not None and item in active_items and item not in s:
            s[item] = e["ts"]
            out.append((e["seq"], e["ts"], e["user_id"], item, 1))
        elif op == "unsave" and item is not None and item in s:
            del s[item]
            out.append((e["seq"], e["ts"], e["user_id"], item, -1))
        elif op == "clear":
            for it in sorted(s):
                out.append((e["seq"], e["ts"], e["user_id"], it, -1))
            s.clear()
    return out, state


def floored_counts(start: dict, transitions):
    counts = {k: v or 0 for k, v in start.items()}
    for seq, ts, u, item, d in sorted(transitions, key=lambda t: (t[1], t[0])):
        if item in counts:
            counts[item] = max(0, counts[item] + d)
    return counts


def expiring_replay(events, active_items, as_of, ttl):
    per_user: dict[str, list] = {}
    for e in sorted(one_per_seq(events), key=lambda e: (e["ts"], e["seq"])):
        if e["ts"] <= as_of:
            per_user.setdefault(e["user_id"], []).append(e)
    out = []
    for u, evs in per_user.items():
        s, exp = set(), None
        for e in evs:
            if exp is not None and e["ts"] >= exp:
                s = set()
            if e["op"] == "save":
                if e["item_id"] is not None and e["item_id"] in active_items:
                    s.add(e["item_id"])
                    exp = e["ts"] + ttl
            elif e["op"] == "unsave":
                s.discard(e["item_id"])
            elif e["op"] == "clear":
                s = set()
        if exp is not None and exp > as_of:
            out += [(u, i, exp) for i in s]
    return out


def token_bucket_fold(rows, capacity, rate, cost=1.0):
    """rows: (seq, key, ts_seconds) already in processing order. Returns {seq: (allowed, remaining, retry)}."""
    state: dict[str, tuple[float, float]] = {}
    out = {}
    for seq, key, now in rows:
        tokens, last = state.get(key, (float(capacity), now))
        elapsed = max(0.0, now - last)
        t = min(float(capacity), tokens + elapsed * rate)
        if t < cost:
            out[seq] = (False, None, int(math.ceil((cost - t) / rate)))
        else:
            t = t - cost
            state[key] = (t, now)
            out[seq] = (True, int(math.floor(t)), None)
    return out


def seconds(ts: dt.datetime) -> float:
    return ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()


PATCHABLE = ("title", "description", "category", "price", "city", "state", "zip_code", "condition")


def listing_replay(items: list[dict], changes: list[dict], ignored: dict | None = None) -> dict[int, dict]:
    """Apply creates, patches and deletes one at a time in (ts, seq) order.

    When ``ignored`` is a dict it receives ``{seq: reason}`` of changes that did not apply.
    """
    ignored = {} if ignored is None else ignored
    listings = {r["item_id"]: dict(r) for r in items}
    next_id = max(listings) if listings else 0
    for c in sorted(one_per_seq(changes), key=lambda c: (c["ts"], c["seq"])):
        if c["op"] == "create":
            if c["title"] is None or c["price"] is None or c["seller_id"] is None:
                ignored[c["seq"]] = ("missing_title" if c["title"] is None else
                                     "missing_price" if c["price"] is None else "missing_seller_id")
                continue
            next_id += 1
            row = {k: c[k] for k in ("seller_id",) + PATCHABLE}
            row.update(item_id=next_id, views_count=0, saves_count=0, created_at=c["ts"], updated_at=c["ts"],
                       is_active=True)
            listings[next_id] = row
        elif c["op"] in ("patch", "delete"):
            cur = listings.get(c["item_id"])
            if cur is None:
                ignored[c["seq"]] = "unknown_item"
            elif cur["seller_id"] != c["seller_id"]:
                ignored[c["seq"]] = "wrong_seller"
            elif c["op"] == "patch":
                for k in PATCHABLE:
                    if c[k] is not None:
                        cur[k] = c[k]
            else:
                del listings[c["item_id"]]
    return listings
