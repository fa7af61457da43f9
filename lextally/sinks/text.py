"""Writing and reading word count files.

The output layout mirrors a word count job's: ``word<sep>count<LF>`` lines,
unquoted and unescaped (the CSV writer would quote tokens holding ``"``),
sorted by the word's UTF-8 bytes, plus a ``_SUCCESS`` marker; an existing
target folder, even an empty one, is refused.

``shards=1`` (the default) writes one sorted file. That file is written by
one task, after the counts have been aggregated on all executors, so the
single task sees one row per distinct word, not the text. Two layouts write
large vocabularies in parallel:

* ``shards=None`` writes as many files as the counts need, sorted
  throughout: every word of a part file comes before those of the next one.
* ``shards=N`` sends each word to shard ``shard_of(word, N)`` (see
  :mod:`lextally.functions.shard`). Shard ``i`` is written by task ``i`` to
  part file ``i``, and each file is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.functions.shard import shard_of

# Output compression names accepted by Spark's text writer.
COMPRESSIONS = ("gzip", "bzip2", "deflate")


def lay_out_counts(df: DataFrame, shards: int | None = 1, key: str = "word") -> DataFrame:
    """Place count rows into their output partitions, each sorted by
    ``key``: one partition for ``shards=1``, ranges of ``key`` in ascending
    order for ``shards=None``, else partition ``i`` holds the words of shard
    ``i``. Null keys (if any) go to partition 0."""
    if shards is None:
        return df.repartitionByRange(key).sortWithinPartitions(key)
    if shards < 1:
        raise ValueError("shards must be at least 1")
    if shards == 1:
        return df.repartition(1).sortWithinPartitions(key)
    shard = F.coalesce(shard_of(key, shards), F.lit(0))
    return (
        df.withColumn("_shard", shard)
        .repartitionById(shards, "_shard")
        .sortWithinPartitions(key)
        .drop("_shard")
    )


def count_line(sep: str = "\t", word: str = "word", cnt: str = "cnt") -> Column:
    """``word``, ``sep``, then the count in decimal."""
    return F.concat(F.col(word), F.lit(sep), F.col(cnt).cast("string"))


def write_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write the single string column of ``df`` as text lines to the new
    folder ``path``; refuse an existing target."""
    writer = df.write.mode("errorifexists")
    if compression is not None:
        if compression not in COMPRESSIONS:
            raise ValueError(f"compression must be one of {COMPRESSIONS}")
        writer = writer.option("compression", compression)
    writer.text(path)


def write_counts(
    df: DataFrame,
    path: str,
    sep: str = "\t",
    shards: int | None = 1,
    compression: str | None = None,
) -> None:
    """Write a word count table (``word``, ``cnt``) as sorted
    ``word<sep>count`` lines into the new folder ``path``."""
    laid = lay_out_counts(df.select("word", "cnt"), shards)
    write_lines(laid.select(count_line(sep).alias("value")), path, compression)


def parse_count_lines(lines: DataFrame, sep: str = "\t", col: str = "value") -> DataFrame:
    """Split ``word<sep>count`` lines at the last ``sep`` into ``word`` and
    ``cnt`` (BIGINT). A line that is not a word, the separator and a
    decimal integer fails the job rather than being skipped."""
    value = F.col(col)
    cnt_text = F.substring_index(value, sep, -1)
    ok = value.contains(sep) & cnt_text.rlike(r"^-?[0-9]{1,19}$")
    word = value.substr(F.lit(1), F.length(value) - F.length(cnt_text) - len(sep))
    checked = F.when(ok, cnt_text).otherwise(
        F.raise_error(F.concat(F.lit("malformed count line: "), F.coalesce(value, F.lit("NULL"))))
    )
    return lines.select(word.alias("word"), checked.cast("bigint").alias("cnt"))


def read_count_lines(spark: SparkSession, paths, sep: str = "\t") -> DataFrame:
    """Read word count folders written by :func:`write_counts` (or any
    ``word<sep>count`` text files, compressed or not) back into ``word``,
    ``cnt`` rows. Several folders form one input."""
    if isinstance(paths, str):
        paths = [paths]
    return parse_count_lines(spark.read.text(list(paths)), sep)
