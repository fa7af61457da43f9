"""Merging the output folders of earlier counting runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from lextally.operators.counts import merge_counts
from lextally.sinks.text import read_count_lines, write_counts


def merge_count_folders(
    spark: SparkSession, inputs: Sequence[str], output: str, sep: str = "\t", shards: int = 1
) -> None:
    """Read ``word<sep>count`` folders (any number of part files each, one
    input as a whole), add the counts per word in 64 bits and write one
    sorted total into the new folder ``output``. Only the count files are
    read, never the text they came from. A line that is not a word, the
    separator and an integer fails the job."""
    counts = read_count_lines(spark, list(inputs), sep)
    write_counts(merge_counts(counts), output, sep=sep, shards=shards)
