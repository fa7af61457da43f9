"""Corpus counters: records read, token occurrences and distinct words.

All three numbers come from one scan. Each input row is exploded into its
tokens with ``posexplode_outer``, so a row without tokens still yields one
row (with a null word), and the row is counted once at position 0 (or at
the null position). A first aggregation by ``(*keys, word)`` collapses
repeats map-side; a second one by ``keys`` turns distinct words into a
count. No distinct aggregate, join or second scan is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of


def grouped_metrics(
    df: DataFrame,
    keys: Sequence[str],
    col: str | Column = "value",
    tokens: Column | None = None,
) -> DataFrame:
    """Per group: ``n_records`` (rows, null text included), ``n_tokens``
    (token occurrences) and ``n_words`` (distinct tokens), all BIGINT. A group
    whose rows hold no token gets 0 tokens and 0 words. With no keys the
    result is exactly one row, all zeros for an empty input."""
    arr = tokens if tokens is not None else tokens_of(col)
    exploded = df.select(*keys, F.posexplode_outer(arr).alias("pos", "word"))
    per_word = exploded.groupBy(*keys, "word").agg(
        F.count("word").alias("n_tok"),
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("n_rec"),
    )
    out = per_word.groupBy(*keys).agg(
        F.coalesce(F.sum("n_rec"), F.lit(0)).cast("bigint").alias("n_records"),
        F.coalesce(F.sum("n_tok"), F.lit(0)).cast("bigint").alias("n_tokens"),
        F.count("word").cast("bigint").alias("n_words"),
    )
    return out


def corpus_metrics(df: DataFrame, col: str | Column = "value") -> DataFrame:
    """One row: ``n_records``, ``n_tokens``, ``n_words`` of the text column."""
    return grouped_metrics(df, (), col)

