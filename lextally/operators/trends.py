"""Trending words: those written far more often on a day than in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trending_words(daily: DataFrame, top: int = 20, days: int = 7) -> DataFrame:
    """Each day's ``top`` trending words: ``day``, ``rank`` (from 1), ``word``, ``cnt`` that day,
    ``cnt_before`` in the ``days`` calendar days before, and ``score``, which is
    ``days * cnt / (days + cnt_before)``. ``daily`` holds one row per ``day`` and ``word`` with
    its ``cnt``. Words of equal score are ranked in the order of their bytes."""
    earlier = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    scored = daily.select("day", "word", "cnt", F.coalesce(F.sum("cnt").over(earlier), F.lit(0)).alias("cnt_before"))
    scored = scored.withColumn("score", F.lit(float(days)) * F.col("cnt") / (F.col("cnt_before") + days))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("day", "rank", "word", "cnt", "cnt_before", "score")
