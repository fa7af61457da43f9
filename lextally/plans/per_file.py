"""Per-file word counts, counters and numbered lines over a folder tree.

These read the folder with Spark's text source, so large plain files are
split into blocks and read by many tasks, and each line carries its file's
path (``_metadata.file_path``). Files that hold no line (empty files),
which file scans skip, are added from a listing of the tree's names. Unlike
:mod:`lextally.plans.stored_files`, no file is ever held whole in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.functions.text import repair_utf8, tokens_of
from lextally.operators.counts import word_count_by
from lextally.operators.metrics import grouped_metrics
from lextally.session import new_work_dir
from lextally.sources import hadoop_fs
from lextally.sources.files import read_weighted_lines

_COUNTERS = ("n_records", "n_tokens", "n_words")


def _lines_with_path(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    lines = read_weighted_lines(spark, root, recursive=recursive, with_path=True)
    return lines.withColumn("path", stored_path("path"))


def stored_path(uri: str | Column) -> Column:
    """A file's path as it is stored: file metadata hold it percent-encoded."""
    return F.url_decode(F.replace(F.col(uri) if isinstance(uri, str) else uri, F.lit("+"), F.lit("%2B")))


def folder_word_counts_by_file(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``path`` (file URI), ``word``, ``cnt``: exact word counts of each
    readable file under ``root``. Files without tokens give no rows."""
    lines = _lines_with_path(spark, root, recursive)
    return word_count_by(lines, ["path"], tokens=tokens_of(repair_utf8("value")))


def folder_file_metrics(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``path`` (file URI), ``n_records``, ``n_tokens``, ``n_words`` of each
    readable file under ``root``; empty files get zeros."""
    lines = _lines_with_path(spark, root, recursive)
    metrics = grouped_metrics(lines, ["path"], tokens=tokens_of(repair_utf8("value")))
    # File names only: the listing is metadata, like the text source's own.
    paths = spark.createDataFrame(
        [(p,) for p in hadoop_fs.list_visible_files(spark, root, recursive)], "path STRING"
    )
    zeros = paths.select("path", *(F.lit(0).cast("bigint").alias(c) for c in _COUNTERS))
    return (
        metrics.unionByName(zeros)
        .groupBy("path")
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in _COUNTERS))
    )


def folder_file_lines(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``path`` (file URI), ``line_no`` (BIGINT, from 0), ``value`` (repaired
    text) for every line of the readable files under ``root``, with the
    splittable text source, so large plain files are read by many tasks.

    Each split of a file is read in order by one task, and lines belong to
    the split they start in. The folder is scanned once and its lines are
    stored with their split and their order in it, so numbering rests on the
    splits that were read, whatever a later scan would choose. A line's
    number is its order plus the lines in earlier splits of its file."""
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    scan = reader.load(root).select(
        stored_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        # Increases by one per line within a task, and a task reads each of
        # its splits from start to end, so within a split it numbers lines.
        F.monotonically_increasing_id().alias("_seq"),
        repair_utf8("value").alias("value"),
    )
    stored = new_work_dir(spark, "numbered-lines")
    scan.write.parquet(stored)
    lines = spark.read.schema(scan.schema).parquet(stored)
    per_split = lines.groupBy("path", "_split").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy("path").orderBy("_split")
    offsets = per_split.select(
        "path", "_split", "_first", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset")
    )
    return lines.join(offsets, ["path", "_split"]).select(
        "path",
        (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("bigint").alias("line_no"),
        "value",
    )
