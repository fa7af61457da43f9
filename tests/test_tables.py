"""Published tables: atomic versions, exactly-once application of batches
and micro-batches, and incremental counting of new files."""

import datetime as dt
import os

import pytest

from lextally.plans.upsert import create_totals_table, upsert_batches
from lextally.sinks.changelog import TotalsChangelog
from lextally.sinks.versioned import ConcurrentCommitError, VersionedTable

T0 = dt.datetime(2026, 9, 1)
T1 = dt.datetime(2026, 10, 2)
T2 = dt.datetime(2026, 10, 3)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_applies_each_batch_once(spark, tmp_dir):
    table = VersionedTable(spark, f"{tmp_dir}/totals")
    totals = spark.createDataFrame([("a", 5, T0), ("old", 2, T0)], "word STRING, cnt BIGINT, updated_at TIMESTAMP")
    create_totals_table(table, totals)
    batches = spark.createDataFrame(
        [(1, "a", 2147483647, T1), (1, "new", 1, T1), (2, "a", 1, T2), (2, "a", 1, T2)],
        "batch_id BIGINT, word STRING, cnt BIGINT, written_at TIMESTAMP",
    )
    v = upsert_batches(table, batches)
    want = [("a", 5 + 2147483647 + 2, T2), ("new", 1, T1), ("old", 2, T0)]
    assert rows(table.read()) == want
    assert upsert_batches(table, batches) == v  # rerun: nothing new, no new version
    assert rows(table.read()) == want
    assert table.versions() == [1, 2]


def test_concurrent_commit_refused(spark, tmp_dir):
    table = VersionedTable(spark, f"{tmp_dir}/t")
    data = spark.createDataFrame([("a", 1)], "word STRING, cnt BIGINT")
    log = spark.createDataFrame([], "batch_id BIGINT")
    table.commit(data, log, expected=None)
    table.commit(data, log, expected=1)
    with pytest.raises(ConcurrentCommitError):
        table.commit(data, log, expected=1)
    assert table.current_version() == 2


def test_changelog_replay_and_compaction(spark, tmp_dir):
    log = TotalsChangelog(spark, f"{tmp_dir}/totals")
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "word STRING, cnt BIGINT")
    b1 = spark.createDataFrame([("a", 3)], "word STRING, cnt BIGINT")
    assert log.publish(b0, 0)
    assert not log.publish(b0, 0)  # a replayed micro-batch is published once
    assert log.publish(b1, 1)
    assert rows(log.read()) == [("a", 3), ("b", 2)]
    assert log.compact() == 1
    b2 = spark.createDataFrame([("c", 1)], "word STRING, cnt BIGINT")
    assert log.publish(b2, 2)
    assert rows(log.read()) == [("a", 3), ("b", 2), ("c", 1)]


def test_incremental_stream_runs(spark, tmp_dir):
    from lextally.plans.incremental import run_incremental_word_count

    root = f"{tmp_dir}/in"
    os.makedirs(f"{root}/day")
    with open(f"{root}/a.txt", "w") as f:
        f.write("x y\n")
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    ck = f"{tmp_dir}/ck"
    run_incremental_word_count(spark, root, totals, ck, state_partitions=2)
    assert rows(totals.read()) == [("x", 1), ("y", 1)]
    with open(f"{root}/day/b.txt", "w") as f:
        f.write("x z\n")
    with open(f"{root}/_skip", "w") as f:
        f.write("never\n")
    last = run_incremental_word_count(spark, root, totals, ck, state_partitions=2, compact_every=1)
    assert totals.uncompacted_batches() == []
    assert run_incremental_word_count(spark, root, totals, ck, state_partitions=2) == last
    assert rows(totals.read()) == [("x", 2), ("y", 1), ("z", 1)]


def test_unfinished_commit_is_invisible(spark, tmp_dir):
    table = VersionedTable(spark, f"{tmp_dir}/t")
    data = spark.createDataFrame([("a", 1)], "word STRING, cnt BIGINT")
    log = spark.createDataFrame([], "batch_id BIGINT")
    table.commit(data, log, expected=None)
    # An attempt that wrote its rows but stopped before publishing.
    spark.createDataFrame([("a", 99)], "word STRING, cnt BIGINT").write.parquet(f"{tmp_dir}/t/attempt-unfinished/data")
    assert table.current_version() == 1
    assert rows(table.read()) == [("a", 1)]
