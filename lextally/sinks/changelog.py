"""A running totals table kept as a changelog of micro-batches.

A streaming aggregation in update mode emits, for each micro-batch, only the
words (or other keys) whose totals changed, with their new totals. Each micro-batch's rows
are written to a folder of their own and published by creating the marker
``_batches/<batch id>`` naming that folder (creation is exclusive), so:

* a micro-batch that Spark replays after a failure (same id, same rows)
  finds its marker and writes nothing: each batch is applied once;
* a micro-batch that stopped before its marker left an unreferenced folder
  and no visible change;
* the work per micro-batch is proportional to the words it touched, not
  to the size of the vocabulary.

The current totals are the latest row of each word across published
batches. :meth:`compact` folds the published batches into a snapshot, so
reads stay cheap however long the stream runs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.sources import hadoop_fs


class TotalsChangelog:
    def __init__(self, spark: SparkSession, root: str, keys: str = "word STRING", value: str = "cnt"):
        """``keys`` declares the columns that a total belongs to."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = f"{keys}, {value} BIGINT"
        self.keys = [column.split()[0] for column in keys.split(",")]
        self.value = value

    def _markers(self) -> str:
        return f"{self.root}/_batches"

    def _snapshots(self) -> str:
        return f"{self.root}/_snapshots"

    def published_batches(self) -> list[int]:
        return sorted(int(n) for n in hadoop_fs.list_names(self.spark, self._markers()) if n.isdigit())

    def publish(self, changed: DataFrame, batch_id: int) -> bool:
        """Publish the changed totals (keys, value) of micro-batch
        ``batch_id``; return False when that batch was already published."""
        marker = f"{self._markers()}/{batch_id:020d}"
        if hadoop_fs.exists(self.spark, marker):
            # A stream that replays a micro-batch still has to commit its state for it,
            # which happens only as its rows are computed.
            changed.write.format("noop").mode("overwrite").save()
            return False
        folder = f"changes/batch-{batch_id:020d}-{uuid.uuid4().hex}"
        rows = changed.select(*self.keys, F.col(self.value).cast("bigint").alias(self.value)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        rows.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        return hadoop_fs.create_exclusive(self.spark, marker, folder)

    def changes(self, batch_id: int) -> DataFrame:
        """The totals that micro-batch ``batch_id`` published."""
        folder = hadoop_fs.read_small(self.spark, f"{self._markers()}/{batch_id:020d}").strip()
        return self.spark.read.parquet(f"{self.root}/{folder}").select(*self.keys, self.value)

    def _latest_snapshot(self) -> tuple[int, str] | None:
        names = [n for n in hadoop_fs.list_names(self.spark, self._snapshots()) if n.isdigit()]
        if not names:
            return None
        last = max(names, key=int)
        return int(last), hadoop_fs.read_small(self.spark, f"{self._snapshots()}/{last}").strip()

    def uncompacted_batches(self) -> list[int]:
        """Published micro-batches not yet folded into a snapshot."""
        snap = self._latest_snapshot()
        upto = snap[0] if snap else -1
        return [b for b in self.published_batches() if b > upto]

    def read(self) -> DataFrame:
        """Current totals: one row per key with its latest value."""
        return self._totals_upto(None)

    def compact(self) -> int | None:
        """Write the current totals as a snapshot covering every batch
        published so far; later reads start from it. Returns the last batch
        id covered, or None when there is nothing to compact."""
        batches = self.published_batches()
        if not batches:
            return None
        last = batches[-1]
        snap = self._latest_snapshot()
        if snap and snap[0] >= last:
            return snap[0]
        folder = f"snapshots/upto-{last:020d}-{uuid.uuid4().hex}"
        current = self._totals_upto(last)
        current.withColumn("batch_id", F.lit(last).cast("bigint")).write.mode("errorifexists").parquet(
            f"{self.root}/{folder}"
        )
        hadoop_fs.create_exclusive(self.spark, f"{self._snapshots()}/{last:020d}", folder)
        return last

    def _totals_upto(self, last: int | None) -> DataFrame:
        snap = self._latest_snapshot()
        upto = snap[0] if snap else -1
        frames = [self.spark.read.parquet(f"{self.root}/{snap[1]}")] if snap else []
        folders = [
            f"{self.root}/{hadoop_fs.read_small(self.spark, f'{self._markers()}/{b:020d}').strip()}"
            for b in self.published_batches()
            if b > upto and (last is None or b <= last)
        ]
        if folders:
            frames.append(self.spark.read.parquet(*folders))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        return rows.groupBy(*self.keys).agg(
            F.max_by(self.value, "batch_id").cast("bigint").alias(self.value)
        )
