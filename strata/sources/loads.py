"""Tables that grow load by load, all published together.

A load writes its rows of each table to a part of its own, so running it again
replaces that part. A table either keeps every load's part, or keeps for each
day the part of the load that last rewrote the day. Which parts make up a
version stands in one small file, written when all parts are complete: readers
see the whole load or nothing of it, and earlier versions stay readable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.staging import path_exists

PARTS = "version string, table_name string, load string, day int"


class LoadedTables:
    """The tables under one folder, as of the loads before ``at`` and with the load run at ``at``."""

    def __init__(self, spark: SparkSession, root: str, at: dt.datetime):
        self.spark, self.root = spark, root.rstrip("/")
        self.load = at.strftime("t%Y%m%dT%H%M%S%f")
        published = self._published().filter(F.col("version") < self.load)
        last = published.agg(F.max("version")).first()[0]
        #: (table, load, day) of every part that earlier loads left; one row per load, or per day and table.
        self.base = [(r["table_name"], r["load"], r["day"]) for r in published.filter(F.col("version") == last).collect()]
        self.written: list[tuple[str, str, int | None]] = []

    def _published(self) -> DataFrame:
        path = f"{self.root}/_versions"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], PARTS)
        return self.spark.read.schema(PARTS).parquet(path)

    def _read(self, table: str, parts: Collection[tuple[str, str, int | None]]) -> DataFrame | None:
        own = [f"{self.root}/{table}/load={load}" + ("" if day is None else f"/calendarkey={day}") for name, load, day in parts if name == table]
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*own).drop("load") if own else None

    def before(self, table: str, days: Collection[int] | None = None) -> DataFrame | None:
        """The table as earlier loads left it, or only some days of it; None where it has no part."""
        return self._read(table, [part for part in self.base if days is None or part[2] in days])

    def now(self, table: str) -> DataFrame | None:
        """The table with what this load wrote so far."""
        days = {(name, day) for name, _, day in self.written if day is not None}
        return self._read(table, [part for part in self.base if (part[0], part[2]) not in days] + self.written)

    def own(self, table: str) -> DataFrame | None:
        """What this load wrote of the table."""
        return self._read(table, self.written)

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Add ``rows`` to the table; returns them as written."""
        part = (table, self.load, None)
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/load={self.load}")
        self.written.append(part)
        return self._read(table, [part])

    def replace_days(self, table: str, rows: DataFrame, days: Collection[int]) -> DataFrame | None:
        """Let ``rows`` stand for ``days`` (their calendarkey) from now on; returns them as written."""
        (rows.hint("rebalance", "calendarkey").write.mode("overwrite").partitionBy("calendarkey")
         .parquet(f"{self.root}/{table}/load={self.load}"))
        parts = [(table, self.load, day) for day in days]
        self.written += parts
        return self._read(table, parts)

    def publish(self) -> None:
        """Make this load the current version; a load that is already published stays as it is."""
        if self._published().filter(F.col("version") == self.load).isEmpty():
            replaced = {(name, day) for name, _, day in self.written if day is not None}
            parts = [part for part in self.base if (part[0], part[2]) not in replaced] + self.written
            rows = self.spark.createDataFrame([(self.load, *part) for part in parts], PARTS)
            rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
