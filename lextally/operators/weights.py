"""Weighing the words of documents by how telling they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of
from lextally.session import new_work_dir


def _counted(tokens: Column) -> Column:
    """``word`` and ``cnt`` of each distinct token. Equal ones are neighbours once sorted."""

    def runs(words: Column) -> Column:
        n = F.size(words)
        begins = F.filter(F.sequence(F.lit(0), n - 1), lambda i: (i == 0) | (F.get(words, i) != F.get(words, i - 1)))
        return F.transform(F.array(begins), lambda at: F.transform(
            at, lambda i, nth: F.struct(F.get(words, i).alias("word"), (F.coalesce(F.get(at, nth + 1), n) - i).cast("bigint").alias("cnt"))
        ))

    # As elements of arrays, the sorted words and the places are computed once a row.
    return F.flatten(F.flatten(F.transform(F.array(F.sort_array(tokens)), runs)))


def word_weights(df: DataFrame, key: str = "doc_id", col: str = "text") -> DataFrame:
    """One row per document and distinct token in it: ``key``, ``word``, ``cnt`` (its
    occurrences there), ``n_docs`` (documents holding it) and ``weight``, which is
    ``cnt * ln(N / n_docs)`` for N documents with at least one token. A word that all of
    them hold weighs 0. Documents without tokens give no rows.

    Words are counted within their row, and rows meet only if some share their key. The
    counts per document are stored once, so the text is tokenized once. The documents
    per word are stored too: both sides of the join are then shuffled, and adaptive
    execution can split a word that nearly every document holds."""
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, "word-weights")
    texts = df.select(key, tokens_of(col).alias("tokens")).where(F.size("tokens") > 0)
    counts = texts.select(key, F.inline(_counted(F.col("tokens"))))
    if df.groupBy(key).count().where("count > 1").limit(1).count():
        counts = counts.groupBy(key, "word").agg(F.sum("cnt").alias("cnt"))
    counts.write.parquet(f"{folder}/counts")
    counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))
    spread.write.parquet(f"{folder}/spread")
    spread = spark.read.schema(spread.schema).parquet(f"{folder}/spread")
    n = counts.select(key).distinct().count()
    weight = F.col("cnt") * F.log(F.lit(float(n)) / F.col("n_docs"))
    return counts.join(spread, "word").select(key, "word", "cnt", "n_docs", weight.alias("weight"))
