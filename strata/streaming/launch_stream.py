"""Keeping the launch log current while API documents arrive in any order.

Each micro-batch keeps the documents that are newer than those held, finds the
launches they belong to, and works out the log rows of these launches alone. A
launch whose rocket, pad, payload or core lands later is completed then.

Tables grow by one part per micro-batch, and the latest row of a key counts.
Every ``SNAPSHOT_EVERY`` batches a snapshot replaces the parts before it. A batch
that is replayed after a stop overwrites its own parts and reads only earlier
ones, so its result is the same.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.dedupe import keep_last
from strata.plans.launches import SCHEMAS, LaunchDocuments, launch_rows
from strata.sources.staging import BATCH, path_exists, write_batch

SNAPSHOT_EVERY = 16
DOCUMENT = ["endpoint", "doc_id", "fetched_at", "body"]


class LatestRows:
    """A table in which a later micro-batch's row replaces the earlier one of the same key."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path, list(key)

    def before(self, batch_id: int) -> DataFrame | None:
        """The table as the micro-batches before ``batch_id`` left it; None before the first."""
        snapshot = batch_id // SNAPSHOT_EVERY * SNAPSHOT_EVERY - 1
        at, parts = F.col(BATCH).cast("long"), []
        if snapshot >= 0:
            parts.append(self.spark.read.parquet(f"{self.path}/snapshots").filter(at == snapshot))
        if batch_id > snapshot + 1 and path_exists(self.spark, f"{self.path}/parts"):
            parts.append(self.spark.read.parquet(f"{self.path}/parts").filter((at > snapshot) & (at < batch_id)))
        if not parts:
            return None
        rows = reduce(DataFrame.unionByName, parts)
        return keep_last(rows.withColumn(BATCH, at), self.key, [BATCH]).drop(BATCH)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows, f"{self.path}/parts", str(batch_id))
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            added = self.spark.read.parquet(f"{self.path}/parts").filter(F.col(BATCH).cast("long") == batch_id).drop(BATCH)
            known = self.before(batch_id)
            write_batch(added if known is None else known.join(added, self.key, "left_anti").unionByName(added), f"{self.path}/snapshots", str(batch_id))


class LaunchLogSink:
    """Brings the log up to date with one micro-batch of documents; callable as a ``foreachBatch`` function."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark, self.root = spark, work_dir.rstrip("/")
        self.documents = LatestRows(spark, f"{self.root}/documents", ["endpoint", "doc_id"])
        self.uses = LatestRows(spark, f"{self.root}/uses", ["launch_id", "endpoint", "doc_id"])
        self.rows = LatestRows(spark, f"{self.root}/log", ["launch_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*DOCUMENT).filter(F.col("endpoint").isin(*SCHEMAS) & F.col("doc_id").isNotNull()).checkpoint()
        bad = LaunchDocuments.parse(batch).quarantine
        write_batch(bad, f"{self.root}/quarantine", str(batch_id))
        same = [batch[c].eqNullSafe(bad[c]) for c in DOCUMENT]
        fresh = keep_last(batch.join(bad, same, "left_anti"), ["endpoint", "doc_id"], ["fetched_at", "body"]).select(*DOCUMENT)
        held = self.documents.before(batch_id)
        if held is not None:
            newer = F.struct("fetched_at", "body")
            known = held.select("endpoint", "doc_id", newer.alias("_held"))
            fresh = fresh.join(known, ["endpoint", "doc_id"], "left").filter(F.col("_held").isNull() | (newer > F.col("_held"))).select(*DOCUMENT)
        fresh = fresh.checkpoint()
        self.documents.write(fresh, batch_id)
        now = fresh if held is None else held.join(fresh, ["endpoint", "doc_id"], "left_anti").unionByName(fresh)

        changed = LaunchDocuments.parse(fresh).launches
        of = lambda endpoint, ids: F.transform(ids, lambda i: F.struct(F.lit(endpoint).alias("endpoint"), i.alias("doc_id")))
        named = F.concat(*[F.coalesce(of(endpoint, ids), F.array()) for endpoint, ids in (
            ("payloads", F.col("payloads")), ("cores", F.transform("cores", lambda c: c["core"])),
            ("rockets", F.array("rocket")), ("launchpads", F.array("launchpad")))])
        new_uses = (changed.select(F.col("doc_id").alias("launch_id"), F.explode(named).alias("used")).select("launch_id", "used.*")
                    .filter("doc_id is not null").distinct())
        self.uses.write(new_uses, batch_id)
        uses = self.uses.before(batch_id)
        uses = (new_uses if uses is None else uses.unionByName(new_uses)).distinct()

        touched = (changed.select(F.col("doc_id").alias("launch_id"))
                   .unionByName(uses.join(fresh, ["endpoint", "doc_id"], "left_semi").select("launch_id")).distinct().checkpoint())
        needed = (uses.join(touched, "launch_id", "left_semi").select("endpoint", "doc_id")
                  .unionByName(touched.select(F.lit("launches").alias("endpoint"), F.col("launch_id").alias("doc_id"))).distinct())
        rows = launch_rows(LaunchDocuments.parse(now.join(needed, ["endpoint", "doc_id"], "left_semi"))).withColumnRenamed("doc_id", "launch_id")
        # A launch without a row (not landed yet, or without a date) is kept as such, so that it replaces an earlier row.
        self.rows.write(touched.join(rows.withColumn("listed", F.lit(True)), "launch_id", "left"), batch_id)

    def log(self) -> DataFrame:
        """The log as of the last micro-batch."""
        parts = self.spark.read.parquet(f"{self.root}/log/parts")
        last = parts.agg(F.max(F.col(BATCH).cast("long"))).first()[0]
        rows = self.rows.before(0 if last is None else last + 1)
        return (parts.limit(0).drop(BATCH) if rows is None else rows.filter("listed")).drop("launch_id", "listed")


def start_launch_stream(documents: DataFrame, sink: LaunchLogSink) -> StreamingQuery:
    """Bring the log up to date with all documents that ``documents``, a stream, holds now.

    The checkpoint lies in the sink's folder: starting again with the same
    folder goes on after the last finished micro-batch.
    """
    return (documents.select(*DOCUMENT).writeStream.foreachBatch(sink).option("checkpointLocation", f"{sink.root}/_checkpoint")
            .trigger(availableNow=True).start())
