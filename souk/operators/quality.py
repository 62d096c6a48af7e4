"""Constraint checks of stored snapshots and quarantining loads.

The relational store enforces NOT NULL, length, decimal range, unique and
foreign-key rules; Parquet exports do not. Each row gets the array of rules
it breaks: row-level rules are plain predicates, unique rules join to the
keys that repeat, and foreign keys join to the parent keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that may not be NULL, per table.
NOT_NULL = {
    "user_accounts": ("account_id", "user_id", "email", "name"),
    "marketplace_items": ("item_id", "seller_id", "title", "price"),
    "item_images": ("image_id", "item_id", "image_url"),
    "item_vectors": ("item_id", "embedding"),
    "item_saved": ("save_id", "user_id", "item_id"),
    "marketplace_messages": ("message_id", "sender_id", "receiver_id", "item_id", "message_text"),
    "user_activity": (),
}

#: Character limits of text columns, wherever they appear.
MAX_LENGTH = {
    "user_id": 255, "seller_id": 255, "sender_id": 255, "receiver_id": 255, "email": 255, "name": 255,
    "title": 255, "action": 255, "session_id": 255,
    "city": 100, "state": 100, "category": 100,
    "phone": 50, "condition": 50, "activity_type": 50,
    "ip_address": 45, "user_agent": 500,
}

#: Unique keys beyond each table's first column.
EXTRA_UNIQUE = {
    "user_accounts": (("user_id",), ("email",)),
    "item_saved": (("user_id", "item_id"),),
}

#: Foreign keys: columns holding user ids and listing ids.
USER_FKS = {
    "marketplace_items": ("seller_id",), "item_saved": ("user_id",),
    "marketplace_messages": ("sender_id", "receiver_id"), "user_activity": ("user_id",),
}
ITEM_FKS = {
    "item_images": ("item_id",), "item_vectors": ("item_id",), "item_saved": ("item_id",),
    "marketplace_messages": ("item_id",), "user_activity": ("item_id",),
}

#: Largest absolute price a DECIMAL(10,2) column holds.
PRICE_LIMIT = 100_000_000


def _row_rules(name: str, df: DataFrame) -> list[Column]:
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL.get(name, ())]
    rules += [F.when(F.length(c) > n, F.lit(f"length:{c}")) for c, n in MAX_LENGTH.items() if c in df.columns]
    if name == "marketplace_items":
        rules.append(F.when(F.abs(F.col("price")) >= F.lit(PRICE_LIMIT), F.lit("range:price")))
    return rules


def with_violations(name: str, df: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``_rules``: the array of rules the row breaks (empty when clean)."""
    first = df.columns[0]
    # Rules of a row by itself come first: long texts then need not travel through the joins below.
    d = df.withColumn("_own", F.array_compact(F.array(*_row_rules(name, df)).cast("array<string>")))
    flags: list[Column] = []
    uniques = ((first,),) + EXTRA_UNIQUE.get(name, ())
    for i, key in enumerate(uniques):
        dup = (df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
               .groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
               .select(*[F.col(k).alias(f"_u{i}_{k}") for k in key], F.lit(True).alias(f"_dup{i}")))
        cond = reduce(lambda a, b: a & b, [d[k] == F.col(f"_u{i}_{k}") for k in key])
        d = d.join(dup, cond, "left").drop(*[f"_u{i}_{k}" for k in key])
        flags.append(F.when(F.col(f"_dup{i}"), F.lit("unique:" + ",".join(key))))
    parents = [(c, users.select(F.col("user_id").alias("_pk")).distinct()) for c in USER_FKS.get(name, ())]
    parents += [(c, items.select(F.col("item_id").alias("_pk")).distinct()) for c in ITEM_FKS.get(name, ())]
    for j, (col, keys) in enumerate(parents):
        p = keys.select(F.col("_pk").alias(f"_fk{j}"))
        d = d.join(p, d[col] == F.col(f"_fk{j}"), "left")
        flags.append(F.when(F.col(col).isNotNull() & F.col(f"_fk{j}").isNull(), F.lit(f"fk:{col}")))
    rules = F.concat("_own", F.array_compact(F.array(*flags)))
    helper = [c for c in d.columns if c not in df.columns]
    return d.withColumn("_rules", rules).drop(*helper)


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ``(table_name, row_key, rule)`` a stored row breaks; ``row_key`` is the first column as text."""
    users, items = tables["user_accounts"], tables["marketplace_items"]
    out = None
    for name, df in tables.items():
        v = with_violations(name, df, users, items)
        found = v.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"),
                         F.explode("_rules").alias("rule"))
        out = found if out is None else out.unionByName(found)
    return out.distinct()


def snapshot_load(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Split every table into clean and quarantined rows and count them.

    Returns ``report`` ``(table_name, rows_read, rows_clean, rows_quarantined)``
    and, per table, ``clean/{name}`` and ``quarantine/{name}`` (the latter
    with the ``rules`` it breaks).
    """
    users, items = tables["user_accounts"], tables["marketplace_items"]
    out: dict[str, DataFrame] = {}
    reports = []
    for name, df in tables.items():
        v = with_violations(name, df, users, items)
        bad = F.size("_rules") > 0
        out[f"clean/{name}"] = v.where(~bad).drop("_rules")
        out[f"quarantine/{name}"] = v.where(bad).withColumnRenamed("_rules", "rules")
        reports.append(v.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(~bad).alias("rows_clean"),
                             F.count_if(bad).alias("rows_quarantined"))
                       .select(F.lit(name).alias("table_name"), "*"))
    out["report"] = reduce(DataFrame.unionByName, reports)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of every table as stored, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
