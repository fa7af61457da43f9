"""Exact counting and merging of word counts.

Every aggregation here is decomposable, so Spark plans a partial
(map-side) aggregate before the shuffle and a final one after it. A very
frequent word therefore crosses the shuffle once per map task, not once per
occurrence, which is what keeps hot keys from skewing the reduce side; no
salting is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of


def word_count(
    df: DataFrame,
    col: str | Column = "value",
    weight: str | Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Exact, case-sensitive frequency of every distinct token of ``col``:
    columns ``word`` and ``cnt`` (BIGINT), one row per distinct token, in no
    particular order.

    ``weight`` is an optional integer column giving how many times each row
    counts (used when one input is listed several times but read once).
    ``tokens`` overrides the tokenizer with another array expression."""
    return word_count_by(df, (), col, weight=weight, tokens=tokens)


def word_count_by(
    df: DataFrame,
    keys: Sequence[str],
    col: str | Column = "value",
    weight: str | Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Exact word counts per group: columns ``*keys``, ``word``, ``cnt``; one
    row per group and distinct token occurring in it. Groups without tokens
    give no rows. A group holding a large share of the rows is no problem:
    the (group, word) pairs spread it over many reducers and the partial
    aggregate collapses repeats before the shuffle."""
    arr = tokens if tokens is not None else tokens_of(col)
    cols = [*keys, F.explode(arr).alias("word")]
    if weight is not None:
        w = F.col(weight) if isinstance(weight, str) else weight
        cols.append(w.cast("bigint").alias("_weight"))
    exploded = df.select(*cols)
    agg = F.sum("_weight") if weight is not None else F.count(F.lit(1))
    return exploded.groupBy(*keys, "word").agg(agg.cast("bigint").alias("cnt"))


def sum_by_key(df: DataFrame, key: str, value: str, alias: str = "cnt") -> DataFrame:
    """Group by one key and add up an integer value column (values are
    added, rows are not counted). Null values are skipped, a group of only
    nulls sums to null, and null keys form one group. The sum is BIGINT;
    under ANSI arithmetic (the Spark default) an overflow raises instead of
    wrapping."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def merge_counts(*tables: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge partial count tables (``*keys``, ``word``, ``cnt``) into one
    total per key and word, without touching any text. Rows add as given,
    so a table listed twice adds twice. Merging is associative and
    commutative, so merged subsets can be merged again."""
    if not tables:
        raise ValueError("merge_counts needs at least one table")
    cols = [*keys, "word", "cnt"]
    union = tables[0].select(*cols)
    for t in tables[1:]:
        union = union.unionByName(t.select(*cols))
    return union.groupBy(*keys, "word").agg(F.sum(F.col("cnt").cast("bigint")).alias("cnt"))


def sort_by_key(df: DataFrame, key: str = "word") -> DataFrame:
    """Global ascending order by ``key``. String keys compare by their
    unsigned UTF-8 bytes (Spark's default collation), the order the job
    writes its output in. Spark samples the keys and range-partitions them,
    so the sort runs on all executors and partition i precedes i + 1."""
    return df.orderBy(F.col(key).asc())


def counts_with_records(
    df: DataFrame,
    col: str | Column = "value",
    weight: str | Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Word counts that also carry the number of input records: columns
    ``word``, ``cnt``, ``n_rec``. Each record adds its weight (default 1) to
    ``n_rec`` of its first token's word, and a record without tokens to the
    row whose ``word`` is null (its ``cnt`` is 0). Summing ``n_rec`` gives
    the records read, so a job gets its input counter from the same scan
    and shuffle that count the words; callers drop the null row before
    output."""
    arr = tokens if tokens is not None else tokens_of(col)
    w = F.lit(1).cast("bigint") if weight is None else (F.col(weight) if isinstance(weight, str) else weight).cast("bigint")
    exploded = df.select(F.posexplode_outer(arr).alias("pos", "word"), w.alias("_w"))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    return exploded.groupBy("word").agg(
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("_w"))), F.lit(0)).cast("bigint").alias("cnt"),
        F.coalesce(F.sum(F.when(first, F.col("_w"))), F.lit(0)).cast("bigint").alias("n_rec"),
    )
