"""Running Structured Streaming jobs over stored change logs and reading their results.

Sources are file streams over a table's Parquet files. Sinks write each
micro-batch into its own ``batch=N`` folder with ``mode("overwrite")``: a
batch that is retried after a failure carries the same id and the same
input, so it replaces its own earlier files and nothing is written twice.
Checkpoints and sink folders live below the session's shared checkpoint
folder, so a job restarted with the same ``work_dir`` resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.session import new_work_dir
from souk.sources.tables import SCHEMAS, table_path

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``location`` (a file or a folder of files)."""
    path = table_path(location, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", location.rstrip("/"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A bracketed last character makes the path a glob, which matches a single
    # file as well as a folder of part files.
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def batch_writer(root: str, outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
                 partition_by: dict[str, list[str]] | None = None):
    """``foreachBatch`` function writing each named output of a batch to ``{root}/{name}/batch={id}``."""
    parts = partition_by or {}

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # so that several outputs do not work the batch out anew
        try:
            for name, df in outputs(batch, batch_id).items():
                writer = df.write.mode("overwrite")
                if parts.get(name):
                    writer = writer.partitionBy(*parts[name])
                writer.parquet(f"{root}/{name}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def run(stream: DataFrame, job: str, outputs: Callable[[DataFrame, int], dict[str, DataFrame]],
        output_mode: str = "append", partition_by: dict[str, list[str]] | None = None,
        work_dir: str | None = None) -> str:
    """Run ``stream`` over everything available now and return the folder holding its outputs."""
    spark = stream.sparkSession
    root = work_dir or new_work_dir(spark, job)
    query = (stream.writeStream.queryName(f"{job}_{abs(hash(root)) % 10**8}")
             .outputMode(output_mode)
             .option("checkpointLocation", f"{root}/_checkpoint")
             .foreachBatch(batch_writer(root, outputs, partition_by))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return root


def run_ordered(stream: DataFrame, job: str, name: str, work_dir: str | None = None) -> str:
    """Run a stream with per-key state over everything there is, and return the folder holding its output ``name``.

    Micro-batches follow one another until the source has no more. Only the
    RocksDB store keeps map state, so the stream uses it whatever the session does.
    """
    spark = stream.sparkSession
    root = work_dir or new_work_dir(spark, job)
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = (stream.writeStream.queryName(f"{job}_{abs(hash(root)) % 10**8}").outputMode("append")
                 .option("checkpointLocation", f"{root}/_checkpoint")
                 .foreachBatch(lambda batch, at: batch.write.mode("overwrite").parquet(f"{root}/{name}/batch={at}"))
                 .start())
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return root


def read_output(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """All batches of one output, with the ``batch`` id they were written in."""
    path = f"{root}/{name}"
    try:
        return spark.read.option("basePath", path).parquet(f"{path}/batch=*")
    except Exception as exc:  # no batch wrote this output yet
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema + ", batch int")


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Final value of an update-mode changelog: each key's row from its last batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return changes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")


def first_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of an append-mode output, from the earliest batch that emitted it."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch").asc())
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch")
