"""Continuous word counts with Structured Streaming.

A stream of text (files landing in a folder, or rows landing in a table)
or of partial count rows is aggregated by word with Spark's stateful
streaming aggregation: the running total of every word lives in the
query's state store, partitioned by word across the shuffle partitions and
checkpointed with the query's progress. In update mode each micro-batch
emits only the words whose totals changed, and ``foreachBatch`` publishes
them to a :class:`TotalsChangelog`:

* work per micro-batch is proportional to the rows and words it touched,
  never to the size of the vocabulary;
* the micro-batch id names each publication, so a micro-batch that Spark
  replays after a failure or restart (same id, same rows) is published
  once;
* every ``compact_every`` micro-batches the published ones are folded into
  a snapshot, so reading the totals stays cheap however long the stream
  runs;
* the stream's progress (which files or rows were taken) and its state
  are in its checkpoint folder, so a stopped stream resumes where it
  stopped and takes files that arrived meanwhile.

No window or watermark drops late rows: every row counts whenever it
arrives, so state holds one entry per distinct word. For vocabularies
larger than executor memory, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass`` set to
``org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lextally.functions.text import repair_utf8, tokens_of
from lextally.operators.counts import word_count
from lextally.sinks.changelog import TotalsChangelog


# Micro-batches between two snapshots of the totals.
COMPACT_EVERY = 32


def _start(
    totals_stream: DataFrame,
    totals: TotalsChangelog,
    checkpoint: str,
    trigger: dict | None,
    query_name: str | None,
    state_partitions: int | None,
    compact_every: int,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    def publish(changed: DataFrame, batch_id: int) -> None:
        totals.publish(changed, batch_id)
        if then:
            then(batch_id)
        if (batch_id + 1) % compact_every == 0:
            totals.compact()

    writer = (
        totals_stream.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    if state_partitions is None:
        return writer.start()
    # The stream takes its own copy of the session settings when it starts,
    # and the number of state partitions is fixed in its checkpoint from the
    # first run on; the session's own setting is put back at once.
    spark = totals_stream.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


# How old (by modification time, against the newest file seen) a file may
# be and still be taken. The stream's default of seven days would silently
# skip files that land late but were written long ago; every file must count.
MAX_FILE_AGE = "36500d"


def text_stream(
    spark: SparkSession,
    folder: str,
    recursive: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of the files landing under ``folder`` as a stream (``value``),
    with the batch text reader's rules: codec by suffix, leading
    byte-order mark dropped, lines ending at LF, CR or CRLF, hidden names
    skipped at every level. Each file is taken once, however old its
    modification time; the stream's log of taken files therefore keeps
    every file name (names only)."""
    reader = spark.readStream.format("text").option("maxFileAge", MAX_FILE_AGE)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value")


def file_table_stream(
    spark: SparkSession,
    folder: str,
    schema: str | StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the table files landing in ``folder`` as a stream, with a
    declared schema. Each file is taken once, however old its modification
    time."""
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def start_word_count(
    stream: DataFrame,
    totals: TotalsChangelog,
    checkpoint: str,
    col: str = "value",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep ``totals`` holding the running word counts of the text column
    ``col`` of ``stream``; one publication of changed words per
    micro-batch. ``state_partitions`` sets how many partitions hold the
    running totals when the stream first starts (default: the session's
    shuffle partitions); size it to the vocabulary, not to one batch."""
    counts = word_count(stream, tokens=tokens_of(repair_utf8(col)))
    return _start(counts, totals, checkpoint, trigger, query_name, state_partitions, compact_every)


def start_count_merge(
    stream: DataFrame,
    totals: TotalsChangelog,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Keep ``totals`` holding the running totals of a stream of partial
    count rows (``word``, ``cnt``); each micro-batch updates only the words
    it holds. Rows add as given. ``state_partitions`` as in
    :func:`start_word_count`."""
    merged = stream.groupBy("word").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))
    return _start(merged, totals, checkpoint, trigger, query_name, state_partitions, compact_every)


def start_daily_word_count(
    stream: DataFrame,
    totals: TotalsChangelog,
    checkpoint: str,
    line_id: str = "line_id",
    col: str = "value",
    written_at: str = "written_at",
    trigger: dict | None = None,
    query_name: str | None = None,
    state_partitions: int | None = None,
    compact_every: int = COMPACT_EVERY,
    then: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Keep ``totals`` (keys ``day DATE, word STRING``) holding the word counts of each
    UTC day on which lines were written. A line that lands late corrects its own day, and
    rows that share a ``line_id`` are copies of one line, which counts once however far
    apart they land. The ids of all lines taken therefore stay in the stream's state,
    next to one total per day and word. ``then``, if given, is called with the id of each
    micro-batch once its totals are published, and again if the micro-batch is replayed."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(written_at) / 86400).cast("int"))
    lines = stream.dropDuplicates([line_id]).select(day.alias("day"), tokens_of(repair_utf8(col)).alias("words"))
    counts = lines.select("day", F.explode("words").alias("word")).groupBy("day", "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return _start(counts, totals, checkpoint, trigger, query_name, state_partitions, compact_every, then)
