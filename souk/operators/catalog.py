"""Listing search, cards, pages and menus.

"Active" always means ``is_active = true``: a NULL flag counts as inactive.
Orders are spelled out in full, NULL placement included, and end with the
primary key so that pages are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.text import like_pattern

#: Most cards one browse page may return.
MAX_PAGE = 200

#: Pages up to this many rows are small enough to broadcast into the image join.
BROADCAST_ROWS = 100_000

#: Columns of a listing card, in output order.
CARD_COLUMNS = ("item_id", "title", "price", "category", "condition", "city", "state",
                "views_count", "saves_count", "created_at", "thumbnail")

#: Columns returned by the search filters.
FILTER_COLUMNS = ("item_id", "seller_id", "title", "category", "price", "condition", "city",
                  "state", "created_at")

#: The home page's fixed category menu.
HOME_CATEGORIES = ("Phones", "Laptops", "Audio", "Cameras", "Gaming", "Wearables")


def active(items: DataFrame) -> DataFrame:
    """Listings whose ``is_active`` is true (NULL is inactive)."""
    return items.where(F.col("is_active"))


def _supplied(value) -> bool:
    return value is not None and value != ""


def keyword_predicate(term: str) -> Column:
    """Title or description matches ``%term%`` ignoring case; ``%`` and ``_`` are wildcards."""
    pattern = like_pattern(term)
    return F.coalesce(F.col("title").ilike(pattern), F.lit(False)) | F.coalesce(
        F.col("description").ilike(pattern), F.lit(False))


def keyword_search(items: DataFrame, term: str | None) -> DataFrame:
    """Active listings whose title or description contains ``term`` (one phrase, no ranking)."""
    df = active(items)
    if _supplied(term):
        df = df.where(keyword_predicate(term))
    return df.select(*FILTER_COLUMNS)


def filter_predicate(category: str | None = None, search: str | None = None,
                     min_price=None, max_price=None, condition: str | None = None,
                     city: str | None = None) -> Column:
    """AND of every supplied search filter; an empty string turns a filter off, 0 does not."""
    pred = F.col("is_active")
    if _supplied(category):
        pred = pred & (F.col("category") == F.lit(category))
    if _supplied(condition):
        pred = pred & (F.col("condition") == F.lit(condition))
    if min_price is not None and min_price != "":
        pred = pred & (F.col("price") >= F.lit(min_price))
    if max_price is not None and max_price != "":
        pred = pred & (F.col("price") <= F.lit(max_price))
    if _supplied(city):
        pred = pred & F.lower(F.col("city")).contains(F.lower(F.lit(city)))
    if _supplied(search):
        pred = pred & keyword_predicate(search)
    return pred


def filter_listings(items: DataFrame, category: str | None = None, search: str | None = None,
                    min_price=None, max_price=None, condition: str | None = None,
                    city: str | None = None) -> DataFrame:
    """Active listings meeting every supplied filter; comparisons reach the Parquet scan."""
    # A WHERE drops rows whose predicate is NULL, and keeping the conjuncts
    # bare lets Spark push each comparison into the Parquet scan.
    pred = filter_predicate(category, search, min_price, max_price, condition, city)
    return items.where(pred).select(*FILTER_COLUMNS)


def filter_by_location(items: DataFrame, city: str | None = None, state: str | None = None) -> DataFrame:
    """Active listings whose city and state equal the given values exactly, with case."""
    df = active(items)
    if _supplied(city):
        df = df.where(F.col("city") == F.lit(city))
    if _supplied(state):
        df = df.where(F.col("state") == F.lit(state))
    return df.select(*FILTER_COLUMNS)


def count_listings(items: DataFrame, **filters) -> DataFrame:
    """One row with the number of listings a search matches, before paging and without images."""
    return items.where(filter_predicate(**filters)).agg(F.count(F.lit(1)).alias("total"))


def thumbnails(images: DataFrame) -> DataFrame:
    """``(item_id, thumbnail)`` of every image flagged as a thumbnail (NULL flag is not)."""
    return images.where(F.col("is_thumbnail")).select("item_id", F.col("image_url").alias("thumbnail"))


def _card_select(df: DataFrame) -> DataFrame:
    return df.select("item_id", "title", F.col("price").cast("double").alias("price"), "category",
                     "condition", "city", "state", "views_count", "saves_count", "created_at", "thumbnail")


def listing_cards(items: DataFrame, images: DataFrame) -> DataFrame:
    """Each active listing with each of its thumbnail images; none gives one card with NULL."""
    return _card_select(active(items).join(thumbnails(images), "item_id", "left"))


def card_order() -> list[Column]:
    """Newest first (NULL first), then item id, then thumbnail (NULL first)."""
    return [F.col("created_at").desc_nulls_first(), F.col("item_id").asc(),
            F.col("thumbnail").asc_nulls_first()]


def _page_cards(matching: DataFrame, images: DataFrame, skip: int, limit: int) -> DataFrame:
    """Cards at positions skip+1..skip+limit of the card order.

    Every listing gives at least one card, so the page only needs the first
    ``skip + limit`` listings: those are taken with a distributed top-k first
    and only they are joined to the images.
    """
    need = skip + limit
    top = matching.orderBy(F.col("created_at").desc_nulls_first(), F.col("item_id").asc()).limit(need)
    ids = top.select("item_id")
    # Keep only the page's images before joining, so images are filtered where
    # they are scanned instead of being shuffled or broadcast whole.
    thumbs = thumbnails(images).join(F.broadcast(ids) if need <= BROADCAST_ROWS else ids, "item_id", "left_semi")
    cards = _card_select(top.join(thumbs, "item_id", "left"))
    page = cards.orderBy(*card_order())
    if skip:
        page = page.offset(skip)
    return page.limit(limit)


def browse_listings(items: DataFrame, images: DataFrame, skip: int = 0, limit: int = 20,
                    **filters) -> DataFrame:
    """The search page: one page of cards of the matching listings, with their total count."""
    skip = max(0, int(skip))
    limit = max(0, min(int(limit), MAX_PAGE))
    pred = filter_predicate(**filters)
    cols = ["item_id", "title", "price", "category", "condition", "city", "state",
            "views_count", "saves_count", "created_at"]
    matching = items.where(pred).select(*cols)
    total = items.where(pred).agg(F.count(F.lit(1))).scalar()
    return _page_cards(matching, images, skip, limit).withColumn("total", total)


def card_directory(items: DataFrame, images: DataFrame, **filters) -> DataFrame:
    """Where the cards of a search lie: ``(hour, cards)``, the hour of ``created_at`` as text.

    One row per hour, whatever the number of listings. Store it next to the
    tables and hand it to ``deep_page`` for each page.
    """
    shown = thumbnails(images).groupBy("item_id").agg(F.count(F.lit(1)).alias("_shown"))
    return (items.where(filter_predicate(**filters)).select("item_id", _hour().alias("hour"))
            .join(shown, "item_id", "left")
            .groupBy("hour").agg(F.sum(F.coalesce("_shown", F.lit(1))).alias("cards")))


def _hour() -> Column:
    return F.substring(F.col("created_at").cast("string"), 1, 13)


def deep_page(items: DataFrame, images: DataFrame, directory: DataFrame, skip: int, limit: int = 20,
              **filters) -> DataFrame:
    """The cards at positions skip+1..skip+limit of a search, at about the same cost for any ``skip``.

    ``directory`` is that of ``card_directory`` for the same filters. It tells
    which hours the page lies in, and only their listings are sorted.
    """
    skip, limit = max(0, int(skip)), max(0, min(int(limit), MAX_PAGE))
    newest_first = Window.orderBy(F.col("hour").desc_nulls_first())
    # The window holds one narrow row per hour; at most ``limit`` hours come back.
    hours = (directory.withColumn("_end", F.sum("cards").over(newest_first))
             .where((F.col("_end") > skip) & (F.col("_end") - F.col("cards") < skip + limit))
             .select("hour", (F.col("_end") - F.col("cards")).alias("before")).collect())
    named = sorted(row.hour for row in hours if row.hour is not None)
    inside = F.lit(False)
    if named:
        first, last = (F.lit(f"{hour}:00:00").cast("timestamp_ntz") for hour in (named[0], named[-1]))
        inside = (F.col("created_at") >= first) & (F.col("created_at") < last + F.expr("INTERVAL 1 HOUR"))
    if len(named) < len(hours):
        inside = inside | F.col("created_at").isNull()
    page = items.where(filter_predicate(**filters) & inside)
    thumbs = thumbnails(images).join(page.select("item_id"), "item_id", "left_semi")
    return (_card_select(page.join(thumbs, "item_id", "left")).orderBy(*card_order())
            .offset(skip - min((row.before for row in hours), default=skip)).limit(limit))


def home_pool(items: DataFrame, images: DataFrame, pool: int = 120) -> DataFrame:
    """The first ``pool`` cards of an unfiltered browse, numbered 1.. as ``pool_rank``."""
    cards = _page_cards(active(items).select("item_id", "title", "price", "category", "condition",
                                             "city", "state", "views_count", "saves_count",
                                             "created_at"), images, 0, pool)
    # The pool is bounded by ``pool`` rows, so one ordered window over it is cheap.
    return cards.withColumn("pool_rank", F.row_number().over(Window.orderBy(*card_order())).cast("int"))


def _top_of_pool(pool_df: DataFrame, metric: str | None, k: int) -> DataFrame:
    order = ([F.col(metric).desc_nulls_last()] if metric else []) + [F.col("pool_rank").asc()]
    return (pool_df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .where(F.col("rank") <= k)
            .select(*CARD_COLUMNS, "rank", "pool_rank"))


def trending_listings(items: DataFrame, images: DataFrame, pool: int = 120, k: int = 10) -> DataFrame:
    """Top ``k`` pool cards by lifetime ``views_count``; ties keep pool order."""
    return _top_of_pool(home_pool(items, images, pool), "views_count", k)


def most_saved_listings(items: DataFrame, images: DataFrame, pool: int = 120, k: int = 10) -> DataFrame:
    """Top ``k`` pool cards by ``saves_count``; ties keep pool order."""
    return _top_of_pool(home_pool(items, images, pool), "saves_count", k)


def new_arrivals(items: DataFrame, images: DataFrame, pool: int = 120, k: int = 10) -> DataFrame:
    """The ``k`` newest cards: the head of the pool, so rank equals pool_rank."""
    return _top_of_pool(home_pool(items, images, pool), None, k)


def home_feed(items: DataFrame, images: DataFrame, pool: int = 120, k: int = 10) -> DataFrame:
    """The three home sections as one table, computed from one pool."""
    p = home_pool(items, images, pool)
    sections = [("trending", "views_count"), ("most_saved", "saves_count"), ("new_arrivals", None)]
    out = None
    for name, metric in sections:
        part = _top_of_pool(p, metric, k).withColumn("section", F.lit(name))
        out = part if out is None else out.unionByName(part)
    return out.select(*CARD_COLUMNS, "section", F.col("rank").cast("int").alias("rank"),
                      F.col("pool_rank").cast("int").alias("pool_rank"))


def pool_category_counts(items: DataFrame, images: DataFrame, categories: Sequence[str] = HOME_CATEGORIES,
                         pool: int = 120) -> DataFrame:
    """Pool cards per category of a fixed menu; empty menu categories give 0."""
    spark = items.sparkSession
    menu = spark.createDataFrame([(c,) for c in categories], "category string")
    counts = home_pool(items, images, pool).groupBy("category").agg(F.count(F.lit(1)).alias("cards"))
    return (F.broadcast(menu).join(counts, "category", "left")
            .select("category", F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards")))


def category_counts(items: DataFrame) -> DataFrame:
    """Active listings per category, largest first; NULL is a group."""
    return (active(items).groupBy("category").agg(F.count(F.lit(1)).alias("listings"))
            .orderBy(F.col("listings").desc(), F.col("category").asc_nulls_last()))


def distinct_locations(items: DataFrame) -> DataFrame:
    """Distinct ``(city, state)`` of active listings, ascending with NULL last."""
    return (active(items).select("city", "state").distinct()
            .orderBy(F.col("city").asc_nulls_last(), F.col("state").asc_nulls_last()))


def listing_details(items: DataFrame, images: DataFrame) -> DataFrame:
    """Every active listing with its non-NULL image URLs by upload order (NULL last), then id."""
    urls = (images.where(F.col("image_url").isNotNull())
            .groupBy("item_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("upload_order").isNull().alias("o_null"), "upload_order", "image_id",
                "image_url"))).alias("_imgs"))
            .select("item_id", F.transform("_imgs", lambda s: s["image_url"]).alias("images")))
    return (active(items).join(urls, "item_id", "left")
            .select("item_id", "seller_id", "title", "description", "category",
                    F.col("price").cast("double").alias("price"), "condition", "city", "state",
                    "views_count", "saves_count", "created_at",
                    F.coalesce("images", F.array().cast("array<string>")).alias("images")))


def best_image(items: DataFrame, images: DataFrame) -> DataFrame:
    """One display image per active listing as an array of zero or one URL.

    Images rank by ``is_thumbnail`` descending with NULL first, then
    ``upload_order`` (NULL last), then ``image_id``; the first wins even when
    its URL is empty. ``min_by`` keeps this a partial aggregation.
    """
    key = F.struct(
        F.when(F.col("is_thumbnail").isNull(), 0).when(F.col("is_thumbnail"), 1).otherwise(2).alias("f"),
        F.col("upload_order").isNull().alias("o_null"), F.col("upload_order").alias("o"),
        F.col("image_id").alias("i"))
    chosen = images.groupBy("item_id").agg(F.min_by("image_url", key).alias("url"))
    return (active(items).select("item_id").join(chosen, "item_id", "left")
            .select("item_id",
                    F.when(F.col("url").isNull() | (F.col("url") == ""), F.array().cast("array<string>"))
                    .otherwise(F.array("url")).alias("images")))


def listings_with_seller(items: DataFrame, users: DataFrame) -> DataFrame:
    """Active listings with ``seller{user_id, name, city, state}``; NULL only for a NULL seller id."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("name").alias("_name"),
                     F.col("city").alias("_city"), F.col("state").alias("_state"))
    df = active(items).select("item_id", "title", "seller_id").join(
        u, F.col("seller_id") == F.col("_uid"), "left")
    seller = F.when(F.col("seller_id").isNull(), F.lit(None)).otherwise(F.struct(
        F.col("_uid").alias("user_id"), F.col("_name").alias("name"),
        F.col("_city").alias("city"), F.col("_state").alias("state")))
    return df.select("item_id", "title", "seller_id", seller.alias("seller"))


def seller_contacts(items: DataFrame, users: DataFrame) -> DataFrame:
    """Active listings matched to their seller's account: id, e-mail, name and title."""
    u = users.select(F.col("user_id").alias("_uid"), F.col("email").alias("seller_email"),
                     F.col("name").alias("seller_name"))
    return (active(items).join(u, F.col("seller_id") == F.col("_uid"), "inner")
            .select("item_id", "seller_id", "seller_email", "seller_name", F.col("title").alias("item_title")))


def lookup_listings(items: DataFrame, ids: DataFrame) -> DataFrame:
    """Listings by id, inactive included; ``found`` is false for ids with no listing."""
    keys = ids.select("item_id").where(F.col("item_id").isNotNull()).distinct()
    it = items.select(F.col("item_id").alias("_iid"), "title", "seller_id", "is_active",
                      F.col("price").cast("double").alias("price"))
    return (keys.join(it, F.col("item_id") == F.col("_iid"), "left")
            .select("item_id", F.col("_iid").isNotNull().alias("found"), "title", "seller_id",
                    "is_active", "price"))


def lookup_users(users: DataFrame, keys: DataFrame, by: str = "user_id", active_only: bool = False) -> DataFrame:
    """Public profiles by ``user_id`` or exact ``email``; password data is never selected.

    With ``active_only`` an account whose ``is_active`` is not true counts as
    not found, as in a login lookup. With ``by="email"`` the matched account's
    ``user_id`` is returned next to the key.
    """
    k = keys.select(F.col(by).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    u = users.select(F.col(by).alias("_match"), F.col("user_id").alias("_uid"), "name", "email",
                     "city", "state", "is_verified", "is_active")
    if active_only:
        u = u.where(F.col("is_active"))
    joined = k.join(u, F.col("_key") == F.col("_match"), "left")
    profile = ["name", "email", "city", "state", "is_verified", "is_active"]
    if by == "user_id":
        return joined.select(F.col("_key").alias("user_id"), F.col("_match").isNotNull().alias("found"),
                             *profile)
    return joined.select(F.col("_key").alias(by), F.col("_match").isNotNull().alias("found"),
                         F.col("_uid").alias("user_id"), *[c for c in profile if c != by])
