"""Declared schemas and typed readers for the stored marketplace tables.

Nothing is inferred: every table is read with the schema below, so a file whose
columns drift fails loudly instead of silently changing types downstream.
Keys are BIGINT, money is DECIMAL(10,2) and timestamps are TIMESTAMP_NTZ
(UTC wall time without a zone).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ID = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_I = T.IntegerType()
_MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "user_accounts": _schema(
        ("account_id", _ID), ("user_id", _S), ("email", _S), ("name", _S),
        ("phone", _S), ("profile_picture", _S), ("bio", _S), ("city", _S),
        ("state", _S), ("zip_code", _I), ("created_at", _TS), ("last_login", _TS),
        ("is_active", _B), ("is_verified", _B)),
    "marketplace_items": _schema(
        ("item_id", _ID), ("seller_id", _S), ("title", _S), ("description", _S),
        ("category", _S), ("price", _MONEY), ("city", _S), ("state", _S),
        ("zip_code", _I), ("condition", _S), ("views_count", _I), ("saves_count", _I),
        ("created_at", _TS), ("updated_at", _TS), ("is_active", _B)),
    "item_images": _schema(
        ("image_id", _ID), ("item_id", _ID), ("image_url", _S), ("is_thumbnail", _B),
        ("upload_order", _I), ("created_at", _TS)),
    "item_vectors": _schema(
        ("item_id", _ID), ("embedding", T.ArrayType(T.FloatType(), True))),
    "item_saved": _schema(
        ("save_id", _ID), ("user_id", _S), ("item_id", _ID), ("saved_at", _TS)),
    "marketplace_messages": _schema(
        ("message_id", _ID), ("sender_id", _S), ("receiver_id", _S), ("item_id", _ID),
        ("message_text", _S), ("sent_at", _TS), ("is_read", _B)),
    "user_activity": _schema(
        ("activity_id", _ID), ("user_id", _S), ("item_id", _ID), ("activity_type", _S),
        ("action", _S), ("activity_metadata", _S), ("session_id", _S),
        ("ip_address", _S), ("user_agent", _S), ("created_at", _TS)),
    "wishlist_events": _schema(
        ("seq", _ID), ("ts", _TS), ("user_id", _S), ("item_id", _ID), ("op", _S)),
    "contact_requests": _schema(
        ("seq", _ID), ("ts", _TS), ("buyer_id", _S), ("item_id", _ID),
        ("subject", _S), ("message", _S), ("email_ok", _B)),
    "listing_changes": _schema(
        ("seq", _ID), ("ts", _TS), ("op", _S), ("item_id", _ID), ("seller_id", _S),
        ("title", _S), ("description", _S), ("category", _S), ("price", _MONEY),
        ("city", _S), ("state", _S), ("zip_code", _I), ("condition", _S),
        ("images", T.ArrayType(_schema(("image_url", _S)), True))),
    "request_log": _schema(("seq", _ID), ("service", _S), ("line", _S)),
    "bus_records": _schema(
        ("record_id", _ID), ("source", _S), ("channel", _S), ("key", _S),
        ("value", _S), ("ts", _TS)),
}

#: The seven snapshot tables exported from the relational store.
SNAPSHOT_TABLES = (
    "user_accounts", "marketplace_items", "item_images", "item_vectors",
    "item_saved", "marketplace_messages", "user_activity",
)

#: Change logs and raw feeds, in arrival order by ``seq`` or ``record_id``.
LOG_TABLES = ("wishlist_events", "contact_requests", "listing_changes", "request_log", "bus_records")

ALL_TABLES = SNAPSHOT_TABLES + LOG_TABLES


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one stored table with its declared schema."""
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).format(fmt).load(table_path(base, name))


def read_jdbc(spark: SparkSession, url: str, name: str, num_partitions: int = 8,
              key: str | None = None, properties: dict | None = None) -> DataFrame:
    """Typed scan of a table in a relational store over JDBC.

    When ``key`` (a serial BIGINT column) is given, the read is split into
    ``num_partitions`` ranges of that key so executors fetch in parallel; the
    bounds come from one ``min``/``max`` query on the store. Columns are cast
    to the declared schema.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in props.items():
        reader = reader.option(k, v)
    if key is not None:
        bounds = (spark.read.format("jdbc").option("url", url)
                  .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {name}")
                  .options(**props).load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", key).option("lowerBound", int(bounds["lo"]))
                      .option("upperBound", int(bounds["hi"]) + 1)
                      .option("numPartitions", num_partitions))
    df = reader.load()
    schema = SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    return df.select([
        df[present[f.name.lower()]].cast(f.dataType).alias(f.name) if f.name.lower() in present
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, base).marketplace_items``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)
