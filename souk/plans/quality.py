"""Load audits: row counts, constraint findings, quarantining loads and shard labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from souk.operators import quality as q
from souk.operators import sharding as sh
from souk.sources.tables import ALL_TABLES, SNAPSHOT_TABLES, Tables

#: Shards of the export ring, before and after a third shard joins.
SHARDS = ("shard0", "shard1")
SHARDS_GROWN = ("shard0", "shard1", "shard2")


def _snapshots(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    t = Tables(spark, base)
    return {name: t[name] for name in SNAPSHOT_TABLES}


def table_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every input table."""
    t = Tables(spark, base)
    return q.table_counts({name: t[name] for name in ALL_TABLES})


TABLE_COUNTS_SQL = "\nUNION ALL\n".join(f"SELECT '{n}' AS table_name, count(*) AS rows FROM {n}" for n in ALL_TABLES)


def check_constraints(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row that breaks a rule of the relational schema."""
    return q.check_constraints(_snapshots(spark, base))


def snapshot_load(spark: SparkSession, base: str) -> DataFrame:
    """Rows read, clean and quarantined per snapshot table."""
    return snapshot_load_outputs(spark, base)["report"]


def snapshot_load_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The per-table report, clean snapshots and quarantined rows with their rules."""
    return q.snapshot_load(_snapshots(spark, base))


def assign_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every account labelled with its shard on the two-shard ring."""
    return sh.assign_shards(Tables(spark, base).user_accounts.select("user_id"), "user_id", SHARDS)


def assign_shards_outputs(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Accounts with their shard, to be written partitioned by shard, and the per-shard load."""
    labelled = sh.assign_shards(Tables(spark, base).user_accounts, "user_id", SHARDS)
    return {"accounts": labelled, "load": labelled.groupBy("shard").count()}


def shard_load(spark: SparkSession, base: str) -> DataFrame:
    """Accounts per shard on the two- and three-shard rings, for capacity planning."""
    from pyspark.sql import functions as F
    accounts = Tables(spark, base).user_accounts.select("user_id")
    two = sh.assign_shards(accounts, "user_id", SHARDS).groupBy("shard").count().withColumn("nodes", F.lit(2))
    three = sh.assign_shards(accounts, "user_id", SHARDS_GROWN).groupBy("shard").count().withColumn("nodes", F.lit(3))
    return two.unionByName(three).select(F.col("nodes").cast("int").alias("nodes"), "shard",
                                         F.col("count").alias("accounts"))


def shard_moves(spark: SparkSession, base: str) -> DataFrame:
    """Accounts that move when a third shard joins the ring."""
    return sh.shard_moves(Tables(spark, base).user_accounts, "user_id", SHARDS, SHARDS_GROWN)


def _ring_sql(nodes) -> str:
    values = ", ".join(f"('{n}')" for n in nodes)
    return f"(SELECT md5(n || ':' || CAST(i AS VARCHAR)) AS h, n AS node FROM (VALUES {values}) t(n), range(150) r(i))"


def _owner_sql(ring: str) -> str:
    return (f"coalesce((SELECT arg_min(node, r.h) FROM {ring} r WHERE r.h > md5(u.user_id)), "
            f"(SELECT arg_min(node, h) FROM {ring}))")


ASSIGN_SHARDS_SQL = f"""
SELECT u.user_id, {_owner_sql(_ring_sql(SHARDS))} AS shard FROM user_accounts u
"""

SHARD_LOAD_SQL = f"""
SELECT 2 AS nodes, shard, count(*) AS accounts
FROM (SELECT {_owner_sql(_ring_sql(SHARDS))} AS shard FROM user_accounts u) GROUP BY shard
UNION ALL
SELECT 3, shard, count(*) FROM (SELECT {_owner_sql(_ring_sql(SHARDS_GROWN))} AS shard FROM user_accounts u)
GROUP BY shard
"""

SHARD_MOVES_SQL = f"""
SELECT * FROM (
  SELECT u.user_id, {_owner_sql(_ring_sql(SHARDS))} AS from_shard, {_owner_sql(_ring_sql(SHARDS_GROWN))} AS to_shard
  FROM user_accounts u
) WHERE from_shard IS DISTINCT FROM to_shard
"""
