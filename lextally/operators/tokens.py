"""Row-to-token operators: the map side of a word count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of


def tokenize(
    df: DataFrame,
    col: str | Column = "value",
    keep: Sequence[str] = (),
    tokens: Column | None = None,
) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns of its row, then
    ``word``. Repeated tokens give repeated rows; null, empty and
    whitespace-only text gives none. ``tokens`` overrides the tokenizer with
    another array expression (for example one with an extra delimiter)."""
    arr = tokens if tokens is not None else tokens_of(col)
    return df.select(*keep, F.explode(arr).alias("word"))


def token_pairs(df: DataFrame, col: str | Column = "value") -> DataFrame:
    """Unsummed ``(word, 1)`` pairs, one per token occurrence, with the row
    key dropped: what a map-only run of the job emits."""
    return tokenize(df, col).select("word", F.lit(1).cast("bigint").alias("cnt"))
