"""Queries over stored files held as rows (``path``, ``content``): decoding,
loading lines into a table, and per-file counts and counters.

The rows can come from a table of stored files or from a folder read with
:func:`lextally.sources.files.read_files`; either way Spark distributes the
files over tasks and each task decompresses and splits its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of
from lextally.operators.counts import word_count_by
from lextally.operators.metrics import grouped_metrics
from lextally.session import new_work_dir
from lextally.sources.files import decode_files, file_lines, visible_below
from lextally.sources.tables import read_table

# Folder of the stored files that jobs read.
CORPUS_ROOT = "corpus"


def _stored_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_files")


def _visible_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _stored_files(spark, tables_dir).select("path", "content")
    return files.where(visible_below("path", CORPUS_ROOT))


def repaired_file_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored file (hidden ones included) decompressed by suffix and
    decoded with malformed UTF-8 replaced: ``file_id``, ``text``."""
    files = _stored_files(spark, tables_dir).select("file_id", "path", "content")
    return decode_files(files, keep=["file_id"])


def ingest_lines(files: DataFrame, table_path: str) -> None:
    """Write the lines of ``files`` (``path``, ``content``) as a Parquet
    table (``path``, ``line_no``, ``value``) into the new folder
    ``table_path``."""
    file_lines(files, keep=["path"]).write.mode("errorifexists").parquet(table_path)


def ingested_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the readable files under ``corpus/`` into a line table in the
    work area and return it: one row per line, decoded and repaired."""
    table_path = new_work_dir(spark, "file_lines")
    ingest_lines(_visible_files(spark, tables_dir), table_path)
    return spark.read.parquet(table_path)


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts per readable file under ``corpus/``: ``path``,
    ``word``, ``cnt``."""
    lines = file_lines(_visible_files(spark, tables_dir), keep=["path"])
    return word_count_by(lines, ["path"], "value")


def per_file_metrics(files: DataFrame) -> DataFrame:
    """Lines, token occurrences and distinct tokens of each file of
    ``files`` (``path``, ``content``); files without lines get zeros. The
    zero rows are unioned in and summed away rather than joined, so no
    shuffle join is needed."""
    metrics = grouped_metrics(file_lines(files, keep=["path"]), ["path"], "value")
    zeros = files.select(
        "path",
        F.lit(0).cast("bigint").alias("n_records"),
        F.lit(0).cast("bigint").alias("n_tokens"),
        F.lit(0).cast("bigint").alias("n_words"),
    )
    return (
        metrics.unionByName(zeros)
        .groupBy("path")
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n_records", "n_tokens", "n_words")))
    )


def file_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable file under ``corpus/``: ``path``, ``n_records``,
    ``n_tokens``, ``n_words``; empty files included."""
    return per_file_metrics(_visible_files(spark, tables_dir))


def metrics_by_day(files: DataFrame, root: str = CORPUS_ROOT) -> DataFrame:
    """``day``, ``n_files``, ``n_records``, ``n_tokens`` and ``n_words`` of ``files``
    (``path``, ``content``) by the day folder below ``root``. Subfolders belong to their
    day; files outside day folders form one group whose ``day`` is null. Empty files count
    as files, and a word that occurs in two files of a day counts once."""
    day = F.nullif(F.regexp_extract("path", rf"^{root}/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/", 1), F.lit(""))
    dated = files.select("path", "content", day.alias("day"))
    none = F.lit(0).cast("bigint")
    text = grouped_metrics(file_lines(dated, keep=["day"]), ["day"], "value").withColumn("n_files", none)
    n_files = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_files"))
    counters = ("n_files", "n_records", "n_tokens", "n_words")
    for counter in counters[1:]:
        n_files = n_files.withColumn(counter, none)
    return text.unionByName(n_files).groupBy("day").agg(*(F.sum(c).cast("bigint").alias(c) for c in counters))


def corpus_metrics_by_file_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, lines, tokens and distinct words of each day folder under ``corpus/``."""
    return metrics_by_day(_visible_files(spark, tables_dir))


def word_index(files: DataFrame) -> DataFrame:
    """Where each word occurs in ``files`` (``path``, ``content``): ``word``, ``path``,
    ``cnt`` (occurrences in the file) and ``lines``, the numbers of the file's lines that
    hold it, ascending. Repeats on a line collapse before the line numbers are gathered."""
    words = file_lines(files).select("path", "line_no", F.explode(tokens_of("value")).alias("word"))
    per_line = words.groupBy("word", "path", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "path").agg(
        F.sum("n").alias("cnt"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )


def stored_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the word index of the readable files under ``corpus/`` as a table in the work
    area and return it. Its rows lie in ranges of ``word``, so a lookup reads few files."""
    table_path = new_work_dir(spark, "word_index")
    index = word_index(_visible_files(spark, tables_dir))
    index.repartitionByRange("word").sortWithinPartitions("word", "path").write.parquet(table_path)
    return spark.read.schema(index.schema).parquet(table_path)
