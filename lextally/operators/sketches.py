"""Approximate vocabulary size with a HyperLogLog sketch.

Each task builds a fixed-size HyperLogLog sketch of its tokens
(``hll_sketch_agg``, 2**14 registers, about 0.8% relative standard error,
so a 5% tolerance is six standard errors away); Spark merges the partial
sketches map-side and never materialises the distinct words, so memory
stays small however large the vocabulary grows.

The estimate is read after a union of the sketch with itself. A sketch
built in one pass would otherwise report its running (historic) estimate,
which depends on the order the tokens arrived in; a union switches it to
the estimate computed from the registers alone, and registers are maxima,
so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of

# log2 of the number of sketch registers.
DEFAULT_LG_K = 14


def order_free_estimate(sketch: Column) -> Column:
    """Estimated distinct count of a HyperLogLog sketch column, computed
    from its registers only."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_vocabulary(
    df: DataFrame,
    keys: Sequence[str] = (),
    col: str | Column = "value",
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Estimated number of distinct tokens, ``n_words_est`` (DOUBLE), per
    group of ``keys`` (one row overall without keys). Every group present in
    the input gets a row, 0 when its rows hold no token."""
    exploded = df.select(*keys, F.explode_outer(tokens_of(col)).alias("word"))
    sketched = exploded.groupBy(*keys).agg(F.hll_sketch_agg("word", lg_k).alias("_sketch"))
    return sketched.select(
        *keys, F.coalesce(order_free_estimate(F.col("_sketch")), F.lit(0)).cast("double").alias("n_words_est")
    )
