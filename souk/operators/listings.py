"""Listing upkeep: creates, partial edits and hard deletes applied to stored snapshots.

Sellers' writes arrive as a change log (``create``, ``patch``, ``delete``)
ordered by ``(ts, seq)``. Each operator returns new snapshots as DataFrames
and never overwrites what it reads. New ids continue after the largest stored
id in change-log order, so reruns give the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.functions.ids import minute_bucket, sequential_ids

#: Listing columns a create carries and a patch may change.
CARRIED = ("seller_id", "title", "description", "category", "price", "city", "state", "zip_code", "condition")
PATCHABLE = ("title", "description", "category", "price", "city", "state", "zip_code", "condition")
LISTING_COLUMNS = ("item_id", "seller_id", "title", "description", "category", "price", "city", "state",
                   "zip_code", "condition", "views_count", "saves_count", "created_at", "updated_at", "is_active")


def _before(ts_a: Column, seq_a: Column, ts_b: Column, seq_b: Column) -> Column:
    return (ts_a < ts_b) | ((ts_a == ts_b) & (seq_a < seq_b))


def changes_of(changes: DataFrame, op: str) -> DataFrame:
    """One row per ``seq`` of the given operation."""
    return changes.where(F.col("op") == op).distinct()


def create_reason() -> Column:
    return (F.when(F.col("title").isNull(), F.lit("missing_title"))
            .when(F.col("price").isNull(), F.lit("missing_price"))
            .when(F.col("seller_id").isNull(), F.lit("missing_seller_id")))


def append_rows(changes: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """``INSERT ... RETURNING`` for create changes: new ids, column defaults and rejects.

    Accepted creates get ``item_id`` = largest stored id + their rank in
    ``(ts, seq)`` order; omitted columns get defaults (counters 0,
    timestamps = ``ts``, active); explicit NULLs stay NULL.
    """
    creates = changes_of(changes, "create").withColumn("_reason", create_reason())
    start = items.agg(F.max("item_id")).scalar()
    ok = sequential_ids(creates.where(F.col("_reason").isNull()), [F.col("ts"), F.col("seq")],
                        minute_bucket("ts"), start, name="item_id")
    rows = ok.select("seq", "item_id", *CARRIED, F.lit(0).cast("int").alias("views_count"),
                     F.lit(0).cast("int").alias("saves_count"), F.col("ts").alias("created_at"),
                     F.col("ts").alias("updated_at"), F.lit(True).alias("is_active"), "ts", "images")
    rejects = creates.where(F.col("_reason").isNotNull()).select("seq", "ts", "op", F.col("_reason").alias("reason"))
    return {"rows": rows, "rejects": rejects}


def create_listings(changes: DataFrame, items: DataFrame, images: DataFrame | None = None) -> dict[str, DataFrame]:
    """New listings and their image rows: array position is the upload order, position 0 the thumbnail.

    NULL image URLs are skipped without renumbering. Image ids continue after
    the largest stored ``image_id`` (0 when ``images`` is not given).
    """
    appended = append_rows(changes, items)
    rows = appended["rows"]
    start = images.agg(F.max("image_id")).scalar() if images is not None else F.lit(0)
    exploded = (rows.select("item_id", "ts", "seq", F.posexplode_outer("images").alias("pos", "img"))
                .where(F.col("img.image_url").isNotNull()))
    new_images = sequential_ids(exploded, [F.col("ts"), F.col("seq"), F.col("pos")], minute_bucket("ts"), start,
                                name="image_id")
    image_rows = new_images.select("item_id", F.col("pos").cast("int").alias("upload_order"),
                                   F.col("img.image_url").alias("image_url"), (F.col("pos") == 0).alias("is_thumbnail"),
                                   F.col("ts").alias("created_at"), "image_id")
    return {"listings": rows.drop("ts", "images"), "images": image_rows, "rejects": appended["rejects"]}


def _patch_values(patches: DataFrame) -> DataFrame:
    """Per item, the last non-NULL value of each patchable column in ``(ts, seq)`` order."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("ts", "seq"))).alias(f"_p_{c}")
            for c in PATCHABLE]
    return patches.groupBy("item_id").agg(*aggs)


def _apply_values(listings: DataFrame, values: DataFrame) -> DataFrame:
    out = listings.join(values, "item_id", "left")
    cols = [F.coalesce(F.col(f"_p_{c}"), F.col(c)).alias(c) if c in PATCHABLE else F.col(c) for c in LISTING_COLUMNS]
    return out.select(*cols)


def _all_null(df: DataFrame) -> Column:
    cond = F.lit(True)
    for c in PATCHABLE:
        cond = cond & F.col(c).isNull()
    return cond


def patch_listings(changes: DataFrame, items: DataFrame) -> dict[str, DataFrame]:
    """Partial edits that match both listing and seller; NULL fields leave values unchanged."""
    patches = changes_of(changes, "patch")
    owners = items.select(F.col("item_id").alias("_iid"), F.col("seller_id").alias("_owner"))
    checked = patches.join(owners, patches["item_id"] == owners["_iid"], "left")
    reason = (F.when(F.col("_iid").isNull(), F.lit("unknown_item"))
              .when(~F.coalesce(F.col("seller_id") == F.col("_owner"), F.lit(False)), F.lit("wrong_seller"))
              .when(_all_null(checked), F.lit("empty_patch")))
    checked = checked.withColumn("_reason", reason)
    valid = checked.where(F.col("_reason").isNull() | (F.col("_reason") == "empty_patch"))
    return {"items": _apply_values(items, _patch_values(valid)),
            "ignored": checked.where(F.col("_reason").isNotNull()).select("seq", "ts", "op", "item_id", "seller_id",
                                                                         F.col("_reason").alias("reason"))}


def valid_deletes(changes: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``item_id`` of deletes whose seller owns the listing."""
    deletes = changes_of(changes, "delete")
    owners = items.select("item_id", F.col("seller_id").alias("_owner"))
    return (deletes.join(owners, "item_id", "inner").where(F.col("seller_id") == F.col("_owner"))
            .select("item_id").distinct())


def delete_cascade(tables: dict[str, DataFrame], item_deletes: DataFrame,
                   user_deletes: DataFrame | None = None) -> dict[str, DataFrame]:
    """Remove listings (and, optionally, users) with every dependent row; report per table.

    ``tables`` holds ``marketplace_items``, ``item_images``, ``item_saved``,
    ``marketplace_messages`` and ``user_activity``. Images, saves and messages
    of a removed listing go; its activity rows stay with ``item_id`` NULL. A
    removed user takes their listings, saves, messages and activity with them.
    Returns the new tables and ``report``
    ``(table_name, rows_before, rows_removed, rows_nulled)``.
    """
    items = tables["marketplace_items"]
    gone_items = item_deletes.select("item_id").distinct()
    users = None
    if user_deletes is not None:
        users = user_deletes.select("user_id").distinct()
        owned = items.join(users, items["seller_id"] == users["user_id"], "left_semi").select("item_id")
        gone_items = gone_items.unionByName(owned).distinct()
    flag_item = gone_items.withColumn("_gone_item", F.lit(True))
    out, report = {}, []

    def flagged(df: DataFrame, item_col: str | None, user_cols: tuple[str, ...]) -> DataFrame:
        d = df
        if item_col:
            d = d.join(flag_item.withColumnRenamed("item_id", "_fi"), d[item_col] == F.col("_fi"), "left").drop("_fi")
        else:
            d = d.withColumn("_gone_item", F.lit(None).cast("boolean"))
        gone_user = F.lit(False)
        if users is not None:
            for i, uc in enumerate(user_cols):
                u = users.select(F.col("user_id").alias(f"_u{i}"), F.lit(True).alias(f"_gu{i}"))
                d = d.join(u, d[uc] == F.col(f"_u{i}"), "left").drop(f"_u{i}")
                gone_user = gone_user | F.coalesce(F.col(f"_gu{i}"), F.lit(False))
        return d.withColumn("_gone_user", gone_user).withColumn(
            "_gone_item", F.coalesce(F.col("_gone_item"), F.lit(False)))

    specs = {
        "marketplace_items": ("item_id", ("seller_id",), "remove"),
        "item_images": ("item_id", (), "remove"),
        "item_saved": ("item_id", ("user_id",), "remove"),
        "marketplace_messages": ("item_id", ("sender_id", "receiver_id"), "remove"),
        "user_activity": ("item_id", ("user_id",), "null"),
    }
    for name, (item_col, user_cols, mode) in specs.items():
        df = tables[name]
        cols = df.columns
        d = flagged(df, item_col, user_cols)
        if mode == "remove":
            removed = F.col("_gone_item") | F.col("_gone_user")
            nulled = F.lit(False)
            out[name] = d.where(~removed).select(*cols)
        else:
            removed = F.col("_gone_user")
            nulled = F.col("_gone_item") & ~F.col("_gone_user")
            out[name] = d.where(~removed).select(
                *[F.when(nulled, F.lit(None).cast(df.schema[item_col].dataType)).otherwise(F.col(c)).alias(c)
                  if c == item_col else F.col(c) for c in cols])
        report.append(d.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(removed).alias("rows_removed"),
                            F.count_if(nulled).alias("rows_nulled")).select(F.lit(name).alias("table_name"), "*"))
    rep = report[0]
    for r in report[1:]:
        rep = rep.unionByName(r)
    out["report"] = rep
    return out


def listing_upkeep(changes: DataFrame, items: DataFrame, images: DataFrame, saved: DataFrame,
                   messages: DataFrame, activity: DataFrame) -> dict[str, DataFrame]:
    """Creates, patches and deletes applied in ``(ts, seq)`` order, with images and cascades.

    A listing exists from its create (snapshot listings always) until its
    first valid delete. Patches and deletes count only while the listing
    exists and only from its seller. Returns the new ``marketplace_items``,
    ``item_images``, ``item_saved``, ``marketplace_messages`` and
    ``user_activity`` tables and the ``ignored`` changes with a reason.
    """
    created = create_listings(changes, items, images)
    snap = items.select(*LISTING_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("_from_ts"),
                        F.lit(None).cast("bigint").alias("_from_seq"))
    # A created listing exists from its create, whose ts is its created_at.
    fresh = created["listings"].select(*LISTING_COLUMNS, F.col("created_at").alias("_from_ts"),
                                       F.col("seq").alias("_from_seq"))
    listings = snap.unionByName(fresh)
    life = listings.select(F.col("item_id").alias("_iid"), F.col("seller_id").alias("_owner"), "_from_ts", "_from_seq")

    def check(op: str) -> DataFrame:
        ch = changes_of(changes, op).join(life, F.col("item_id") == F.col("_iid"), "left")
        exists = F.col("_iid").isNotNull() & (F.col("_from_ts").isNull() |
                                              _before(F.col("_from_ts"), F.col("_from_seq"), F.col("ts"), F.col("seq")))
        return ch.withColumn("_exists", F.coalesce(exists, F.lit(False))).withColumn(
            "_owner_ok", F.coalesce(F.col("seller_id") == F.col("_owner"), F.lit(False)))

    deletes = check("delete")
    first_delete = (deletes.where(F.col("_exists") & F.col("_owner_ok")).groupBy("item_id")
                    .agg(F.min(F.struct("ts", "seq")).alias("_deleted")))
    patches = check("patch").join(first_delete, "item_id", "left")
    alive = F.col("_deleted").isNull() | _before(F.col("ts"), F.col("seq"), F.col("_deleted.ts"), F.col("_deleted.seq"))
    patch_ok = F.col("_exists") & alive & F.col("_owner_ok")
    values = _patch_values(patches.where(patch_ok))
    kept = listings.join(first_delete, "item_id", "left_anti").select(*LISTING_COLUMNS)
    new_items = _apply_values(kept, values)

    all_images = images.unionByName(created["images"].select(*images.columns))
    cascade = delete_cascade({"marketplace_items": listings.select(*LISTING_COLUMNS), "item_images": all_images,
                              "item_saved": saved, "marketplace_messages": messages, "user_activity": activity},
                             first_delete.select("item_id"))

    def reason_of(df: DataFrame, ok: Column) -> DataFrame:
        r = (F.when(~F.col("_exists"), F.lit("unknown_item")).when(~F.col("_owner_ok"), F.lit("wrong_seller")))
        return df.where(~ok).select("seq", "ts", "op", "item_id", "seller_id", r.alias("reason"))

    later_delete = deletes.join(first_delete, "item_id", "left")
    is_first = (F.col("_deleted.seq") == F.col("seq"))
    ignored = (reason_of(patches.withColumn("_exists", F.col("_exists") & alive), patch_ok)
               .unionByName(reason_of(later_delete.withColumn("_exists", F.col("_exists") & (
                   F.col("_deleted").isNull() | ~_before(F.col("_deleted.ts"), F.col("_deleted.seq"),
                                                         F.col("ts"), F.col("seq")))),
                   F.col("_exists") & F.col("_owner_ok") & is_first))
               .unionByName(created["rejects"].select("seq", "ts", "op", F.lit(None).cast("bigint").alias("item_id"),
                                                      F.lit(None).cast("string").alias("seller_id"), "reason")))
    return {"marketplace_items": new_items, "item_images": cascade["item_images"], "item_saved": cascade["item_saved"],
            "marketplace_messages": cascade["marketplace_messages"], "user_activity": cascade["user_activity"],
            "ignored": ignored, "report": cascade["report"]}
