"""Keeping a stored word count table up to date as files arrive.

Spark's file source records which files were taken, the running totals live in
the stream's state, and each run publishes only the words it changed. A run that
stops part way changes nothing visible, and a repeated run finds no new file.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from lextally.sinks.changelog import TotalsChangelog


def run_incremental_word_count(
    spark: SparkSession,
    root: str,
    totals: TotalsChangelog,
    checkpoint: str,
    state_partitions: int | None = None,
    compact_every: int = 8,
) -> int | None:
    """One run of the incremental word count as a file stream on an
    ``availableNow`` trigger: take every readable file under ``root`` that
    earlier runs (sharing ``checkpoint``) have not taken, add its words to
    the running totals and publish the changed words. Every ``compact_every``
    micro-batches the published ones are folded into a snapshot, so reads
    stay cheap while most runs write only what changed.
    Returns the last published micro-batch id, or None before the first.

    The stream's checkpoint is the record of counted files and of the
    running totals; a run with no new file adds nothing, and a run stopped
    part way resumes at its last committed micro-batch. Work per run
    follows the new files, not the size of the table."""
    from lextally.streaming.running_counts import start_word_count, text_stream

    query = start_word_count(
        text_stream(spark, root),
        totals,
        checkpoint,
        trigger={"availableNow": True},
        state_partitions=state_partitions,
        compact_every=compact_every,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    published = totals.published_batches()
    return published[-1] if published else None
