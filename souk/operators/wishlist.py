"""Wishlists: replaying the change log, counters, expiry, reconciliation and pages.

A request handler keeps one set per user and changes it one request at a time.
Here a whole change log is applied at once:

* saves and unsaves are events of a ``(user, item)`` pair; the state after an
  event is simply "saved" for a save and "not saved" for an unsave, so a
  ``lag`` over each pair tells whether an event really changed anything;
* a ``clear`` removes every pair its user holds at that moment; each pair
  only needs to know the first clear after each of its events, found with
  one ordered pass per user;
* a real save of a missing or inactive listing is never possible, so such
  saves are dropped up front with a semi join.

Events are applied in ``(ts, seq)`` order and redelivered copies (same
``seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.ids import minute_bucket, sequential_ids
from souk.functions.running import prior_extreme


def _before(ts_a: Column, seq_a: Column, ts_b: Column, seq_b: Column) -> Column:
    """``(ts_a, seq_a) < (ts_b, seq_b)``."""
    return (ts_a < ts_b) | ((ts_a == ts_b) & (seq_a < seq_b))


def _day(ts: str = "ts") -> Column:
    """Day bucket of a row; rows without a timestamp (snapshot rows) come before any day."""
    return F.coalesce(F.to_date(ts), F.lit("0001-01-01").cast("date"))


def prepare_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """One row per ``seq``; saves of listings that are missing or inactive are dropped.

    A ``clear`` carries no listing, so its ``item_id`` is set to NULL.
    """
    e = (events.where(F.col("op").isin("save", "unsave", "clear")).distinct()
         .select("seq", "ts", "user_id", F.when(F.col("op") != "clear", F.col("item_id")).alias("item_id"), "op"))
    live = items.where(F.col("is_active")).select("item_id", F.lit(True).alias("_live"))
    return (e.join(live, "item_id", "left")
            .where((F.col("op") == "clear") | (F.col("item_id").isNotNull() &
                                               ((F.col("op") == "unsave") | F.col("_live").isNotNull())))
            .select("seq", "ts", "user_id", "item_id", "op"))


def wishlist_transitions(saved: DataFrame, events: DataFrame, items: DataFrame) -> DataFrame:
    """Real changes of the wishlist snapshot ``saved`` under the change log ``events``.

    Returns ``(seq, ts, user_id, item_id, delta)``: +1 for a save that adds a
    pair, -1 for an unsave that removes one, and -1 per pair a clear removes.
    """
    e = prepare_events(events, items)
    init = saved.select("user_id", "item_id").distinct().select(
        "user_id", "item_id", F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("seq"),
        F.lit("init").alias("op"))
    stream = init.unionByName(e.select("user_id", "item_id", "ts", "seq", "op"))

    # First clear after each row, per user: a running minimum taken newest
    # first, split by day so that a power user is not one task.
    clear_key = F.when(F.col("op") == "clear", F.struct("ts", "seq"))
    rows = prior_extreme(stream, ["user_id"], [F.col("ts").desc_nulls_last(), F.col("seq").desc_nulls_last()],
                         _day(), F.col("_bk").desc(), clear_key, "_next_clear", "min"
                         ).where(F.col("op") != "clear")

    w = Window.partitionBy("user_id", "item_id").orderBy(F.col("ts").asc_nulls_first(),
                                                         F.col("seq").asc_nulls_first())
    saved_after = F.col("op").isin("init", "save")
    rows = (rows.withColumn("_saved", saved_after)
            .withColumn("_prev_saved", F.lag("_saved").over(w))
            .withColumn("_prev_clear", F.lag("_next_clear").over(w))
            .withColumn("_next_ts", F.lead("ts").over(w))
            .withColumn("_next_seq", F.lead("seq").over(w)))
    cleared_before = (F.col("_prev_clear").isNotNull() &
                      _before(F.col("_prev_clear.ts"), F.col("_prev_clear.seq"), F.col("ts"), F.col("seq")))
    prev_state = F.coalesce(F.col("_prev_saved"), F.lit(False)) & ~F.coalesce(cleared_before, F.lit(False))
    own = F.when(((F.col("op") == "save") & ~prev_state) | ((F.col("op") == "unsave") & prev_state),
                 F.struct(F.col("seq"), F.col("ts"), F.when(F.col("op") == "save", 1).otherwise(-1).alias("delta")))
    removed_by_clear = (F.col("_saved") & F.col("_next_clear").isNotNull() &
                        (F.col("_next_ts").isNull() |
                         _before(F.col("_next_clear.ts"), F.col("_next_clear.seq"),
                                 F.col("_next_ts"), F.col("_next_seq"))))
    by_clear = F.when(removed_by_clear, F.struct(F.col("_next_clear.seq").alias("seq"),
                                                 F.col("_next_clear.ts").alias("ts"), F.lit(-1).alias("delta")))
    # Each row gives at most its own transition and the removal by the next
    # clear; both come out of one pass.
    changes = F.filter(F.array(own, by_clear), lambda c: c.isNotNull())
    return (rows.select("user_id", "item_id", F.inline(changes))
            .select("seq", "ts", "user_id", "item_id", F.col("delta").cast("int").alias("delta")))


def apply_save_counts(items: DataFrame, transitions: DataFrame) -> DataFrame:
    """Each listing's saves counter after its transitions, floored at 0 after every step.

    With running sums ``S_k`` of the deltas and a start ``c0``, the floored
    result is ``S_n + max(c0, -min_k S_k)``, so one ordered pass per listing
    gives the sum and the lowest running sum, and no step-by-step replay is
    needed.
    """
    # Per (item, day): the day's sum and lowest running sum; then days in
    # order give each day's offset. A popular listing is thus split by day
    # instead of being summed row by row in one task.
    day = F.to_date("ts")
    w_day = (Window.partitionBy("item_id", "_day").orderBy("ts", "seq")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_day = (transitions.withColumn("_day", day).withColumn("_run", F.sum("delta").over(w_day))
               .groupBy("item_id", "_day").agg(F.sum("delta").alias("_sum"), F.min("_run").alias("_low_in_day")))
    w_items = (Window.partitionBy("item_id").orderBy(F.col("_day").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, -1))
    per_item = (per_day.withColumn("_before", F.coalesce(F.sum("_sum").over(w_items), F.lit(0)))
                .groupBy("item_id").agg(F.sum("_sum").alias("_total"),
                                        F.min(F.col("_before") + F.col("_low_in_day")).alias("_low")))
    c0 = F.coalesce(F.col("saves_count"), F.lit(0))
    final = F.when(F.col("_total").isNull(), c0).otherwise(
        F.col("_total") + F.greatest(c0, -F.col("_low")))
    return (items.join(per_item, "item_id", "left")
            .select("item_id", final.cast("int").alias("saves_count")))


def items_with_save_counts(items: DataFrame, transitions: DataFrame) -> DataFrame:
    """The listings table with ``saves_count`` replaced by the updated counter."""
    counts = apply_save_counts(items, transitions).withColumnRenamed("saves_count", "_new")
    return (items.join(counts, "item_id", "left")
            .withColumn("saves_count", F.col("_new")).drop("_new").select(*items.columns))


def wishlist_sync(saved: DataFrame, events: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """The wishlist snapshot and the listings' counters after the change log.

    Pairs that never changed keep their row. A pair whose last real change
    is a save gets ``saved_at`` = that save's ``ts`` and a fresh ``save_id``
    after the largest stored one, in ``(ts, seq)`` order.
    """
    tr = wishlist_transitions(saved, events, items)
    last = tr.groupBy("user_id", "item_id").agg(
        F.max_by(F.struct("delta", "ts", "seq"), F.struct("ts", "seq")).alias("_last"))
    kept = (saved.join(last.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
            .select("user_id", "item_id", "saved_at", "save_id"))
    start = saved.agg(F.max("save_id")).scalar()
    added = sequential_ids(
        last.where(F.col("_last.delta") == 1).select("user_id", "item_id", F.col("_last.ts").alias("ts"),
                                                      F.col("_last.seq").alias("seq")),
        [F.col("ts"), F.col("seq")], minute_bucket("ts"), start, name="save_id")
    snapshot = kept.unionByName(added.select("user_id", "item_id", F.col("ts").alias("saved_at"), "save_id"))
    return {"saved": snapshot, "items": items_with_save_counts(items, tr), "transitions": tr}


def expiring_wishlists(events: DataFrame, items: DataFrame, as_of, ttl_days: int = 30) -> DataFrame:
    """What an expiring cache holds at ``as_of``: each set lapses ``ttl_days`` after its last save.

    A save of an active listing renews the whole set's expiry ``E``; any event
    at or after ``E`` finds the set empty. Only the epoch after the last such
    lapse matters, so the result is the pairs whose last change in that epoch
    is a save not followed by a clear, for users whose ``E`` is after ``as_of``.
    """
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    ttl = F.make_dt_interval(F.lit(ttl_days))
    e = prepare_events(events.where(F.col("ts") <= as_of_col), items)
    is_save = F.col("op") == "save"
    e = prior_extreme(e, ["user_id"], [F.col("ts").asc(), F.col("seq").asc()], _day(),
                      F.col("_bk").asc(), F.when(is_save, F.col("ts")), "_last_save", "max")
    lapse = F.col("_last_save").isNotNull() & (F.col("ts") >= F.col("_last_save") + ttl)
    per_user = e.groupBy("user_id").agg(
        F.max(F.when(lapse, F.struct("ts", "seq"))).alias("_epoch"),
        (F.max(F.when(is_save, F.col("ts"))) + ttl).alias("expires_at"))
    live = per_user.where(F.col("expires_at") > as_of_col)
    in_epoch = e.join(live, "user_id", "inner").where(
        F.col("_epoch").isNull() | ~_before(F.col("ts"), F.col("seq"), F.col("_epoch.ts"), F.col("_epoch.seq")))
    last_clear = in_epoch.where(F.col("op") == "clear").groupBy("user_id").agg(
        F.max(F.struct("ts", "seq")).alias("_clear"))
    pair_last = (in_epoch.where(F.col("op") != "clear")
                 .groupBy("user_id", "item_id", "expires_at")
                 .agg(F.max_by(F.struct("op", "ts", "seq"), F.struct("ts", "seq")).alias("_last")))
    held = (pair_last.join(last_clear, "user_id", "left")
            .where((F.col("_last.op") == "save") &
                   (F.col("_clear").isNull() |
                    _before(F.col("_clear.ts"), F.col("_clear.seq"), F.col("_last.ts"), F.col("_last.seq")))))
    return held.select("user_id", "item_id", "expires_at")


def reconcile_wishlists(cached: DataFrame, durable: DataFrame) -> DataFrame:
    """Per user, the cached set when it is not empty, else the stored one (not a union)."""
    c = cached.select("user_id", "item_id").distinct().withColumn("origin", F.lit("cache"))
    d = (durable.select("user_id", "item_id").distinct()
         .join(c.select("user_id").distinct(), "user_id", "left_anti")
         .withColumn("origin", F.lit("durable")))
    return c.unionByName(d)


def insert_if_absent(table: DataFrame, rows: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows win, then the first new row per key.

    Returns the whole resulting table with ``inserted`` telling new rows apart.
    """
    first = rows.groupBy(*keys).agg(F.min_by(F.struct(*rows.columns), F.struct(*order_by)).alias("_r"))
    new = (first.select("_r.*").join(table.select(*keys).distinct(), keys, "left_anti")
           .withColumn("inserted", F.lit(True)))
    return table.withColumn("inserted", F.lit(False)).unionByName(new, allowMissingColumns=True)


def insert_saves_if_absent(saved: DataFrame, events: DataFrame) -> DataFrame:
    """Save events not yet stored become wishlist rows; no listing check applies."""
    stored = (saved.groupBy("user_id", "item_id").agg(F.min_by("saved_at", "save_id").alias("saved_at")))
    saves = (events.dropDuplicates(["seq"]).where((F.col("op") == "save") & F.col("item_id").isNotNull())
             .select("user_id", "item_id", F.col("ts").alias("saved_at"), "ts", "seq"))
    out = insert_if_absent(stored, saves, ["user_id", "item_id"], [F.col("ts"), F.col("seq")])
    return out.select("user_id", "item_id", "saved_at", "inserted")


def saved_counts(saved: DataFrame, users: DataFrame) -> DataFrame:
    """Wishlist size (distinct items) of every user account; 0 when empty."""
    n = saved.groupBy("user_id").agg(F.count_distinct("item_id").alias("saved"))
    return (users.select("user_id").join(n, "user_id", "left")
            .select("user_id", F.coalesce("saved", F.lit(0)).cast("bigint").alias("saved")))


def saved_listings(saved: DataFrame, cards: DataFrame) -> DataFrame:
    """Each user's saved listings as cards; inactive or missing listings give no row."""
    pairs = saved.select("user_id", "item_id").distinct()
    return pairs.join(cards, "item_id", "inner").select("user_id", *cards.columns)


def saved_page(saved: DataFrame, items: DataFrame, skip: int = 0, limit: int = 20) -> DataFrame:
    """One page of each user's saved listings, inactive included, newest listing first."""
    totals = saved.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"))
    it = items.select("item_id", "title", F.col("price").cast("double").alias("price"), "is_active", "created_at")
    w = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("item_id").asc())
    ranked = (saved.select("user_id", "item_id").join(it, "item_id", "inner")
              .withColumn("rank", F.row_number().over(w).cast("int"))
              .where((F.col("rank") > F.lit(skip)) & (F.col("rank") <= F.lit(skip + limit))))
    return ranked.join(totals, "user_id", "left").select(
        "user_id", "rank", "item_id", "title", "price", "is_active", "created_at", "total")
