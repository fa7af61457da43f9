"""Key/value lines: a key, a separator, then the value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lextally.functions.text import key_of, value_of


def split_key_value(
    df: DataFrame, col: str = "value", sep: str = "\t", keep: Sequence[str] = ()
) -> DataFrame:
    """Cut each line at its first ``sep`` into ``key`` and ``value``, as a
    key/value text reader does: later separators stay in the value, a line
    without a separator has the whole line as key and an empty value, and
    nothing is trimmed. Output columns: ``*keep``, ``key``, ``value``."""
    return df.select(*keep, key_of(col, sep).alias("key"), value_of(col, sep).alias("value"))
