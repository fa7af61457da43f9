"""Comparing vocabularies: spelling variants, typical words, overlap and growth."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lextally.functions.text import tokens_of
from lextally.session import stored

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = np.uint64(pow(_BASE, -1, 2**64))


def _spread(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _one_change_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes under which words that differ by one character meet. ``role`` tells what is
    hashed: 0, the word without one character, and which one that is; 1, the word; 2, the
    word without one character. Prefix sums give all of them in time linear in the word."""
    for batch in batches:
        words = batch["word"].to_pylist()
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        end = np.cumsum([len(w) for w in words])
        start = end - [len(w) for w in words]
        n = len(codes)
        power, inverse = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, _BASE_INVERSE, np.uint64)
        power[0] = inverse[0] = 1
        np.multiply.accumulate(power, out=power)
        np.multiply.accumulate(inverse, out=inverse)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_spread(codes + np.uint64(1)) * power[:-1], out=sums[1:])

        owner, at = np.repeat(np.arange(len(words)), end - start), np.arange(n)
        left = sums[at] - sums[start[owner]]
        right = (sums[end[owner]] - sums[at + 1]) * _BASE_INVERSE
        without = (left + right) * inverse[start[owner]]
        place = (at - start[owner]).astype(np.uint64)
        # Leaving out any one of several equal neighbours gives the same string.
        new = np.ones(n, bool)
        new[1:] = (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])
        whole = (sums[end] - sums[start]) * inverse[start]
        keys = np.concatenate([_spread(without + _spread(place + np.uint64(1))), whole, without[new]])
        owners = np.concatenate([owner, np.arange(len(words)), owner[new]])
        roles = np.repeat(np.array([0, 1, 2], np.int8), [n, len(words), new.sum()])
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.view(np.int64)), pa.array(roles), batch["id"].take(pa.array(owners))], ["key", "role", "id"]
        )


def spelling_variants(counts: DataFrame) -> DataFrame:
    """``word``, ``variant``, ``cnt`` and ``variant_cnt`` of every two words of ``counts``
    (``word``, ``cnt``; one row per word) that one inserted, deleted or replaced code point
    turns into each other. The more frequent one comes first; of equally frequent ones, the
    one that sorts first.

    Words meet under hashes of themselves without one character, so only pairs that belong
    into the result do. Long words travel by number and are fetched for the final check."""
    words = counts.where("word IS NOT NULL").select(F.monotonically_increasing_id().alias("id"), "word", "cnt")
    words = stored(words, "variants-words")
    keys = stored(words.select("id", "word").mapInArrow(_one_change_keys, "key BIGINT, role TINYINT, id BIGINT"), "variants-keys")

    def role(n: int, name: str) -> DataFrame:
        return keys.where(F.col("role") == n).select("key", F.col("id").alias(name))

    replaced = role(0, "a").join(role(0, "b"), "key").where("a < b")
    inserted = role(1, "a").join(role(2, "b"), "key")
    pairs = stored(replaced.unionByName(inserted).select("a", "b"), "variants-pairs")

    def side(name: str) -> DataFrame:
        return words.select(F.col("id").alias(name), F.struct((-F.col("cnt")).alias("order"), "word", "cnt").alias(f"{name}_word"))

    met = pairs.join(side("a"), "a").join(side("b"), "b").where(F.levenshtein("a_word.word", "b_word.word", 1) == 1)
    first, second = F.least("a_word", "b_word"), F.greatest("a_word", "b_word")
    return met.select(first.alias("x"), second.alias("y")).select(
        F.col("x.word").alias("word"),
        F.col("y.word").alias("variant"),
        F.col("x.cnt").alias("cnt"),
        F.col("y.cnt").alias("variant_cnt"),
    )


def _score_at(chance: float) -> float:
    """The smallest score that a chi-square variable with one degree of freedom exceeds
    with no more than this ``chance``."""
    low, high = 0.0, 3000.0
    while (middle := (low + high) / 2) not in (low, high):
        if math.erfc(math.sqrt(middle / 2)) <= chance:
            high = middle
        else:
            low = middle
    return low if math.erfc(math.sqrt(low / 2)) <= chance else high


def typical_words(counts: DataFrame, group: str = "source", false_share: float = 0.01) -> DataFrame:
    """``group``, ``word``, ``cnt`` and ``score`` of the words that a group uses significantly
    more often than all others, from word counts per group (``group``, ``word``, ``cnt``). A
    null group is one of its own.

    ``score`` is the log-likelihood ratio of the word's share in the group and elsewhere.
    The threshold holds false discoveries to ``false_share``: of all m pairs of group and
    word, the k best are taken for the largest k whose worst member comes about by chance
    with at most ``false_share * k / m``. Counting the pairs above a threshold and lowering k
    to that count, starting at m, ends at this k without ranking all pairs in one task."""
    counts = stored(counts.select(group, "word", "cnt"), "typical-counts")
    sizes = stored(counts.groupBy(group).agg(F.sum("cnt").cast("double").alias("c")), "typical-groups")
    everywhere = stored(counts.groupBy("word").agg(F.sum("cnt").alias("total")), "typical-words")
    n = float(sizes.agg(F.sum("c")).first()[0] or 0)
    joined = counts.join(everywhere, "word").alias("w").join(sizes.alias("s"), F.col(f"w.{group}").eqNullSafe(F.col(f"s.{group}")))
    a, b, c = F.col("cnt").cast("double"), (F.col("total") - F.col("cnt")).cast("double"), F.col("c")
    share = F.col("total") / F.lit(n)
    elsewhere = F.when(b > 0, b * F.log(b / ((F.lit(n) - c) * share))).otherwise(0.0)
    score = 2 * (a * F.log(a / (c * share)) + elsewhere)
    scored = joined.select(f"w.{group}", "word", "cnt", score.alias("score"), (a > c * share).alias("more"))
    scored = stored(scored, "typical-scores")
    m = k = scored.count()
    least = 0.0
    while k:
        least = _score_at(false_share * k / m)
        before, k = k, scored.where(F.col("score") >= least).count()
        if k == before:
            break
    return scored.where((F.col("score") >= least) & F.col("more") & F.lit(k > 0)).drop("more")


def vocabulary_overlap(df: DataFrame, group: str = "source", col: str = "value", lg_k: int = 15) -> DataFrame:
    """For every two groups with tokens: ``<group>_a`` and ``<group>_b`` (the one that sorts
    first is a), ``n_either_est``, the estimated number of distinct tokens in either, and
    ``overlap_est``, the estimated share of them that both have.

    One scan builds a sketch of each group: its tokens of smallest hash, up to ``2**lg_k``.
    Two sketches tell the size of their union and intersection, exactly for vocabularies
    that fit, else with a standard error of about ``2**(-lg_k / 2)``."""
    words = df.where(F.col(group).isNotNull()).select(group, F.explode(tokens_of(col)).alias("word"))
    # Repeats go first: sketches then take each word of a group once.
    sketches = words.distinct().groupBy(group).agg(F.theta_sketch_agg("word", lg_k).alias("sketch"))
    sketches = stored(sketches, "overlap-sketches")
    # Sketches meet where they are read: a shuffle would carry each one once for every partner.
    a, b = (sketches.select(F.col(group).alias(f"{group}_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab")
    pairs = a.crossJoin(b).where(F.col(f"{group}_a") < F.col(f"{group}_b")).select(
        f"{group}_a",
        f"{group}_b",
        F.theta_sketch_estimate(F.theta_union("sketch_a", "sketch_b", lg_k)).cast("double").alias("n_either_est"),
        F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double").alias("both"),
    )
    share = F.least(F.lit(1.0), F.col("both") / F.col("n_either_est"))
    return pairs.select(f"{group}_a", f"{group}_b", "n_either_est", share.alias("overlap_est"))


def vocabulary_growth(lines: DataFrame, day: str | Column, col: str = "value") -> DataFrame:
    """One row per ``day`` with rows in ``lines``: ``day``, ``n_tokens`` written that day,
    ``n_new_words`` that no earlier day has, and ``n_words``, the distinct words so far."""
    day = F.col(day) if isinstance(day, str) else day
    words = lines.select(day.alias("day"), F.explode_outer(tokens_of(col)).alias("word"))
    # One row per day and word, the null word for rows without tokens among them.
    daily = words.groupBy("day", "word").agg(F.count("word").alias("n_tokens"))
    daily = stored(daily, "growth-words")
    firsts = daily.where("word IS NOT NULL").groupBy("word").agg(F.min("day").alias("day"))
    none = F.lit(0).cast("bigint")
    both = daily.select("day", "n_tokens", none.alias("n_new_words")).unionByName(
        firsts.select("day", none.alias("n_tokens"), F.lit(1).cast("bigint").alias("n_new_words"))
    )
    days = both.groupBy("day").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_new_words").alias("n_new_words"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("n_words", F.sum("n_new_words").over(so_far))
