"""Row filters applied to text before it is tokenized."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from lextally.functions.text import repair_utf8, utf8_length


def drop_long_lines(df: DataFrame, col: str | Column, max_bytes: int) -> DataFrame:
    """Keep rows whose text, in UTF-8 bytes plus one terminator byte, stays
    below ``max_bytes``; so lines of up to ``max_bytes - 2`` bytes stay. Rows
    with null text are dropped. Other columns pass through unchanged.

    The one byte stands for any terminator: a CRLF or a missing final
    terminator is counted as one byte too."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    return df.where(utf8_length(col) + 1 < max_bytes)


def repair_text(df: DataFrame, col: str) -> DataFrame:
    """The same rows and columns, with text column ``col`` decoded as UTF-8
    and each maximal ill-formed subpart replaced by one U+FFFD. Valid text
    (byte-order marks, NUL, line ends included) is unchanged, and repairing
    twice equals repairing once."""
    return df.withColumn(col, repair_utf8(col))
