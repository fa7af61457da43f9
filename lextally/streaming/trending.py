"""Trending words kept up to date while lines are still landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lextally.operators.trends import trending_words
from lextally.sinks.changelog import TotalsChangelog
from lextally.sinks.versioned import VersionedTable
from lextally.streaming.running_counts import start_daily_word_count


def update_trends(totals: TotalsChangelog, lists: VersionedTable, batch_id: int, top: int = 20, days: int = 7) -> None:
    """Publish a version of ``lists`` that takes in what micro-batch ``batch_id`` changed in
    ``totals``. A day's counts matter to its own list and those of the ``days`` after it; only
    these lists are worked out again, from the days they rest on. Versions record the
    micro-batch they stand for, so a replayed one changes nothing."""
    version = lists.current_version()
    if version is not None and lists.read_log(version).where(F.col("batch_id") >= batch_id).limit(1).count():
        return
    written = [r.day for r in totals.changes(batch_id).select("day").distinct().collect()]
    touched = sorted({day + dt.timedelta(n) for day in written for n in range(days + 1)})
    needed = sorted({day - dt.timedelta(n) for day in touched for n in range(days + 1)})
    counts = totals.read().where(F.col("day").isin(needed))
    found = trending_words(counts, top, days).where(F.col("day").isin(touched))
    if version is not None:
        found = found.unionByName(lists.read(version).where(~F.col("day").isin(touched)))
    log = totals.spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
    lists.commit(found.coalesce(1), log, expected=version)


def start_trending_words(
    stream: DataFrame,
    totals: TotalsChangelog,
    lists: VersionedTable,
    checkpoint: str,
    top: int = 20,
    days: int = 7,
    **options,
) -> StreamingQuery:
    """Keep ``lists`` holding each day's ``top`` trending words (as
    :func:`~lextally.operators.trends.trending_words` ranks them) of the lines in ``stream``,
    and ``totals`` the daily counts they rest on. Lines, late ones and copies are treated as
    in :func:`start_daily_word_count`, which also takes the ``options``."""
    return start_daily_word_count(
        stream, totals, checkpoint, then=lambda batch_id: update_trends(totals, lists, batch_id, top, days), **options
    )
