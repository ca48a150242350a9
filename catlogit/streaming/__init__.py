"""Structured Streaming jobs over the project tables.

Sources are file streams over a table's parquet path; jobs run with
``trigger(availableNow=True)``, so one call processes everything available
and stops, and a later call continues from the checkpoint.  Sinks are
either Spark's exactly-once file sink, or ``foreachBatch`` writers that put
micro-batch ``N`` into its own ``batch_id=N`` folder with overwrite, so a
micro-batch replayed after a failure replaces its own output instead of
duplicating it.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: Optional[int] = None) -> DataFrame:
    """A file stream over ``<data_dir>/<name>.parquet`` with the table's schema.

    The path is given as a one-character glob, which lets the file source
    accept a table stored as a single file as well as a folder of files.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def run_available(writer, path: Optional[str] = None) -> None:
    """Start a stream writer on all available input and wait until it is done."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def first_seen(stream: DataFrame, key: str, first_row) -> DataFrame:
    """Per key, the first copy (minimum of ``first_row``) and whether the key is new.

    A streaming aggregation in update mode keeps, per key, the running
    minimum of the row struct and the first and last micro-batch timestamps
    that touched the key.  In a micro-batch's output a key is new exactly
    when both timestamps equal the current batch's, which holds for replays
    too because a replayed batch keeps its timestamp.
    """
    stamped = stream.withColumn("_batch_ts", F.current_timestamp())
    return stamped.groupBy(key).agg(
        F.min(first_row).alias("_first"),
        F.min("_batch_ts").alias("_first_batch"),
        F.max("_batch_ts").alias("_last_batch"),
    )


def new_keys(updates: DataFrame) -> DataFrame:
    """Rows of a ``first_seen`` micro-batch output whose key appears for the first time."""
    return updates.where(F.col("_first_batch") == F.col("_last_batch"))
