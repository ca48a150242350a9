"""Tables whose parts are replaced all at once, so that readers never see a half-written one.

Below the table's folder, ``data`` holds one folder for each write of a part, which never
changes afterwards.  ``published`` is the list of what was shown when: one small file, written last,
makes a finished write visible.  A write that breaks off leaves rows that no reader is led
to, and a DataFrame read earlier keeps showing what was current then.
"""

from __future__ import annotations

import uuid
from typing import Iterable, Optional

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catlogit.session import read_written

PUBLISHED_SCHEMA = "version bigint, part string, folder string"


class PublishedTable:
    """A table of named parts at ``path``; one writer at a time, any number of readers."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark, self.path, self.schema = spark, path, schema

    def write(self, rows: DataFrame) -> str:
        """Write rows that no reader sees yet; returns their folder's name."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/data/{folder}")
        return folder

    def publish(self, folders: dict[str, str]) -> None:
        """Show each part's new folder instead of its old one, for all given parts at once."""
        version = (self._published().agg(F.max("version")).first()[0] or 0) + 1
        entries = [(version, part, folder) for part, folder in folders.items()]
        # A single file appears as a whole or not at all.
        self.spark.createDataFrame(entries, PUBLISHED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/published")

    def replace(self, parts: dict[str, DataFrame]) -> None:
        """Write the parts' new rows and publish them; other parts stay as they are."""
        self.publish({part: self.write(rows) for part, rows in parts.items()})

    def read(self, parts: Optional[Iterable[str]] = None) -> DataFrame:
        """The current rows of the given parts, or of all."""
        listed = self._published()
        if parts is not None:
            listed = listed.where(F.col("part").isin(*parts))
        # One row for each part.
        current = listed.groupBy("part").agg(F.max_by("folder", "version").alias("folder")).collect()
        if not current:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/data/{r.folder}" for r in current))

    def _published(self) -> DataFrame:
        return read_written(self.spark, f"{self.path}/published", PUBLISHED_SCHEMA)
