"""Folding partial count batches into a stored word totals table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lextally.sinks.versioned import VersionedTable


def merge_into_totals(totals: DataFrame, batch_rows: DataFrame) -> DataFrame:
    """Next version of a totals table (``word``, ``cnt``, ``updated_at``).

    ``batch_rows`` holds ``word``, ``cnt`` and ``written_at``; rows add as
    given. A word's new ``cnt`` is its old total (0 if absent) plus its batch
    counts, and ``updated_at`` the latest ``written_at`` of its batch rows,
    or the old value when no batch touched it. Written as one union and one
    aggregation rather than a full outer join: a single shuffle on ``word``
    with map-side partial sums, and no sort."""
    ts = totals.schema["updated_at"].dataType
    old = totals.select(
        "word",
        F.col("cnt").cast("bigint").alias("cnt"),
        F.col("updated_at").alias("_old_at"),
        F.lit(None).cast(ts).alias("_new_at"),
    )
    new = batch_rows.select(
        "word",
        F.col("cnt").cast("bigint").alias("cnt"),
        F.lit(None).cast(ts).alias("_old_at"),
        F.col("written_at").cast(ts).alias("_new_at"),
    )
    return (
        old.unionByName(new)
        .groupBy("word")
        .agg(
            F.sum("cnt").cast("bigint").alias("cnt"),
            F.coalesce(F.max("_new_at"), F.max("_old_at")).alias("updated_at"),
        )
    )


def upsert_batches(table: VersionedTable, batches: DataFrame) -> int:
    """Apply every batch of ``batches`` (``batch_id``, ``word``, ``cnt``,
    ``written_at``) not yet applied to ``table`` and publish the result as a
    new version; return the current version afterwards.

    The ids of applied batches are committed together with the rows, so a
    rerun, or a restart after a stop, applies no batch twice. A run with
    nothing new publishes nothing."""
    current = table.current_version()
    applied = table.read_log(current).select("batch_id")
    pending = batches.join(applied, "batch_id", "left_anti")
    if pending.limit(1).count() == 0:
        return current
    merged = merge_into_totals(table.read(current), pending)
    log = applied.unionByName(pending.select("batch_id").distinct())
    return table.commit(merged, log, expected=current)


def create_totals_table(table: VersionedTable, totals: DataFrame) -> int:
    """Publish ``totals`` as the first version of ``table`` with an empty
    applied log."""
    spark = totals.sparkSession
    empty_log = spark.createDataFrame([], "batch_id BIGINT")
    return table.commit(totals.select("word", "cnt", "updated_at"), empty_log, expected=None)
