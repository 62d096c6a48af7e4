"""Writing the outputs of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.session import checkpoint_root

#: Outputs stored partitioned by a column, by output name.
PARTITIONED = {"events": ["kind"], "jobs": ["route"], "accounts": ["shard"]}


def write_outputs(outputs: dict[str, DataFrame], location: str, mode: str = "errorifexists") -> list[str]:
    """Write each named output to ``{location}/{name}`` as Parquet; returns the paths.

    The default mode refuses to overwrite, so a job never replaces a path it
    may still be reading from.
    """
    paths = []
    for name, df in outputs.items():
        path = f"{location.rstrip('/')}/{name}"
        writer = df.write.mode(mode)
        cols = [c for c in PARTITIONED.get(name.split("/")[-1], []) if c in df.columns]
        if cols:
            writer = writer.partitionBy(*cols)
        writer.parquet(path)
        paths.append(path)
    return paths


def append_new(rows: DataFrame, location: str, key: str) -> DataFrame:
    """Append to the table at ``location`` only rows whose ``key`` it does not hold yet.

    Rerunning a job after a failure therefore never writes a row twice: an
    append-only outbox gets one job per message however often it runs.
    Returns the rows that were appended.
    """
    spark = rows.sparkSession
    try:
        existing = spark.read.parquet(location).select(key)
        new = rows.join(existing, key, "left_anti")
    except Exception as exc:  # the outbox does not exist yet
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        new = rows
    checkpoint_root(spark)  # names the shared folder, or says that none is set
    new = new.checkpoint()
    new.write.mode("append").parquet(location)
    return new
