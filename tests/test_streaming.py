"""Streaming totals: running counts across micro-batches, and a stop and
restart from the checkpoint that neither repeats nor skips input."""

import os

from lextally.sinks.changelog import TotalsChangelog
from lextally.sinks.versioned import VersionedTable
from lextally.streaming.running_counts import (
    file_table_stream,
    start_count_merge,
    start_daily_word_count,
    start_word_count,
    text_stream,
)
from lextally.streaming.trending import start_trending_words, update_trends


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_file_stream_with_restart(spark, tmp_dir):
    root, ck = f"{tmp_dir}/in", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    write(f"{root}/a.txt", "x y x\n")
    q = start_word_count(text_stream(spark, root), totals, ck, state_partitions=2)
    q.processAllAvailable()
    write(f"{root}/day/b.txt", "y\n")
    write(f"{root}/_tmp/c.txt", "hidden\n")
    q.processAllAvailable()
    q.stop()
    assert rows(totals.read()) == [("x", 2), ("y", 2)]
    write(f"{root}/d.txt", "z x\n")
    q = start_word_count(text_stream(spark, root), totals, ck, state_partitions=2)
    q.processAllAvailable()
    q.stop()
    assert rows(totals.read()) == [("x", 3), ("y", 2), ("z", 1)]


def test_count_merge_stream(spark, tmp_dir):
    landing, ck = f"{tmp_dir}/landing", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    schema = "word STRING, cnt BIGINT"
    spark.createDataFrame([("a", 2147483647), ("b", 1)], schema).write.parquet(landing)
    q = start_count_merge(file_table_stream(spark, landing, schema), totals, ck, state_partitions=2)
    q.processAllAvailable()
    spark.createDataFrame([("a", 1), ("a", 1)], schema).write.mode("append").parquet(landing)
    q.processAllAvailable()
    q.stop()
    assert rows(totals.read()) == [("a", 2147483649), ("b", 1)]


def test_late_file_with_old_modification_time_counts(spark, tmp_dir):
    import time

    root, ck = f"{tmp_dir}/in", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    write(f"{root}/new.txt", "a\n")
    q = start_word_count(text_stream(spark, root), totals, ck, state_partitions=2)
    q.processAllAvailable()
    # A file that arrives now but was last modified 30 days ago.
    write(f"{root}/late.txt", "a b\n")
    old = time.time() - 30 * 24 * 3600
    os.utime(f"{root}/late.txt", (old, old))
    q.processAllAvailable()
    q.stop()
    assert rows(totals.read()) == [("a", 2), ("b", 1)]


def test_long_stream_is_compacted(spark, tmp_dir):
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    for i in range(5):
        write(f"{tmp_dir}/in/{i}.txt", f"x w{i}\n")
    stream = text_stream(spark, f"{tmp_dir}/in", max_files_per_trigger=1)
    q = start_word_count(stream, totals, f"{tmp_dir}/ck", state_partitions=2, compact_every=3)
    q.processAllAvailable()
    q.stop()
    assert len(totals.published_batches()) == 5
    assert len(totals.uncompacted_batches()) < 3
    assert rows(totals.read()) == [*((f"w{i}", 1) for i in range(5)), ("x", 5)]


def test_daily_counts_take_late_lines_and_drop_copies(spark, tmp_dir):
    landing, ck = f"{tmp_dir}/landing", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals", keys="day DATE, word STRING")
    assert rows(totals.read()) == []
    schema = "line_id BIGINT, value STRING, written_at TIMESTAMP"

    def land(*lines):
        table = spark.createDataFrame(lines, "line_id BIGINT, value STRING, at STRING")
        table.select("line_id", "value", table["at"].cast("timestamp").alias("written_at")).coalesce(1).write.mode(
            "append"
        ).parquet(landing)

    land((1, "a b a", "2026-01-02T23:59:59Z"), (2, None, "2026-01-02T00:00:00Z"), (3, "a", "2026-01-03T00:00:00Z"))
    q = start_daily_word_count(file_table_stream(spark, landing, schema), totals, ck, state_partitions=2)
    q.processAllAvailable()
    q.stop()
    land((1, "a b a", "2026-01-02T23:59:59Z"), (4, "b", "2026-01-02T12:00:00Z"), (5, "c", "1969-12-31T23:00:00Z"))
    q = start_daily_word_count(file_table_stream(spark, landing, schema), totals, ck, state_partitions=2)
    q.processAllAvailable()
    q.stop()
    assert [(str(day), word, n) for day, word, n in rows(totals.read())] == [
        ("1969-12-31", "c", 1), ("2026-01-02", "a", 2), ("2026-01-02", "b", 2), ("2026-01-03", "a", 1)
    ]


def test_replayed_micro_batch(spark, tmp_dir):
    """A stream stopped between publishing a micro-batch and recording it as done runs it
    again after the restart."""
    root, ck = f"{tmp_dir}/in", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals")
    write(f"{root}/a.txt", "x y x\n")
    q = start_word_count(text_stream(spark, root), totals, ck, state_partitions=2)
    q.processAllAvailable()
    write(f"{root}/b.txt", "y\n")
    q.processAllAvailable()
    q.stop()
    last = max((n for n in os.listdir(f"{ck}/commits") if n.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{ck}/commits/{name}"):
            os.remove(f"{ck}/commits/{name}")
    write(f"{root}/c.txt", "z x\n")
    q = start_word_count(text_stream(spark, root), totals, ck, state_partitions=2)
    q.processAllAvailable()
    q.stop()
    assert rows(totals.read()) == [("x", 3), ("y", 2), ("z", 1)]


def test_trending_words_are_corrected(spark, tmp_dir):
    """Lines made up for the test; the one for day 2 lands last."""
    import datetime as dt

    landing, ck = f"{tmp_dir}/landing", f"{tmp_dir}/ck"
    totals = TotalsChangelog(spark, f"{tmp_dir}/totals", keys="day DATE, word STRING")
    lists = VersionedTable(spark, f"{tmp_dir}/lists")
    schema = "line_id BIGINT, value STRING, written_at TIMESTAMP"

    def day(n):
        return dt.datetime(2026, 10, n, 12, tzinfo=dt.timezone.utc)

    def land(*lines):
        spark.createDataFrame(list(lines), schema).write.mode("append").parquet(landing)
        stream = file_table_stream(spark, landing, schema)
        q = start_trending_words(stream, totals, lists, ck, top=2, trigger={"availableNow": True}, state_partitions=2)
        q.awaitTermination()
        return [(r.day.day, r.rank, r.word, r.cnt, r.cnt_before, r.score) for r in lists.read().orderBy("day", "rank").collect()]

    assert land((1, "a a b c", day(1)), (2, "a b", day(9)), (1, "a a b c", day(1))) == [
        (1, 1, "a", 2, 0, 2.0), (1, 2, "b", 1, 0, 1.0), (9, 1, "a", 1, 0, 1.0), (9, 2, "b", 1, 0, 1.0),
    ]
    corrected = land((3, "a " * 7, day(2)), (4, None, day(3)), (2, "a b", day(9)))
    assert corrected == [
        (1, 1, "a", 2, 0, 2.0), (1, 2, "b", 1, 0, 1.0), (2, 1, "a", 7, 2, 49 / 9),
        (9, 1, "b", 1, 0, 1.0), (9, 2, "a", 1, 7, 0.5),
    ]
    version = lists.current_version()
    update_trends(totals, lists, totals.published_batches()[-1])
    assert lists.current_version() == version
