"""Phrases and vocabularies against SQL, or plain Python where SQL can't state them. Texts
built here are made up."""

import math
import os
import random
import re
from collections import Counter

import pytest

from lextally.operators import vocabulary
from lextally.operators.counts import word_count

TOKEN = re.compile("[^ \t\n\r\f]+")


def phrases_of(lines, least):
    """Every phrase of every line, counted one by one."""
    held = Counter()
    for line in lines:
        words = TOKEN.findall(line or "")
        held.update({" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 2, len(words) + 1)})
    return sorted((p, p.count(" ") + 1, n) for p, n in held.items() if n >= least)


def one_change(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants(spark):
    rng = random.Random(1)
    words = {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(250)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499, "ab,", "AB"}
    counts = {w: rng.randint(1, 3) for w in words}
    expected = set()
    for a in words:
        for b in words:
            if (-counts[a], a.encode()) < (-counts[b], b.encode()) and abs(len(a) - len(b)) < 2 and one_change(a, b):
                expected.add((a, b, counts[a], counts[b]))
    rows = spark.createDataFrame([(w, c, 1) for w, c in counts.items()], "word STRING, cnt BIGINT, id INT").repartition(7)
    found = vocabulary.spelling_variants(rows).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_typical_words_without_any(spark):
    one = word_count(spark.createDataFrame([("a b a",)], "value STRING")).selectExpr("'s' AS source", "*")
    assert vocabulary.typical_words(one).count() == 0
    assert vocabulary.typical_words(one.limit(0)).count() == 0


@pytest.mark.parametrize("lg_k", [15, 12])
def test_vocabulary_overlap(spark, lg_k):
    """Within the sketch when all words fit, else within five standard errors."""
    sets = {"a": range(0, 9000), "b": range(4500, 13500), "c": range(13000, 13100), "Ü": range(20000, 20001), None: range(5)}
    rows = [(s, " ".join(f"w{k}" for k in words), 1) for s, words in sets.items()] + [("a", "w1 w1", 1), ("empty", None, 1)]
    df = spark.createDataFrame(rows, "source STRING, value STRING, sketch INT")
    found = {(r.source_a, r.source_b): r for r in vocabulary.vocabulary_overlap(df, lg_k=lg_k).collect()}
    assert sorted(found) == [("a", "b"), ("a", "c"), ("a", "Ü"), ("b", "c"), ("b", "Ü"), ("c", "Ü")]
    error = 1e-9 if lg_k == 15 else 5 * 2 ** (-lg_k / 2)
    for (a, b), row in found.items():
        either, both = len({*sets[a], *sets[b]}), len({*sets[a]} & {*sets[b]})
        assert abs(row.n_either_est - either) <= error * either
        assert abs(row.overlap_est - both / either) <= error
    assert vocabulary.vocabulary_overlap(df.limit(0)).count() == 0


def test_sketches_are_not_shuffled_for_each_partner(spark):
    df = spark.createDataFrame([(s, f"{s} x") for s in "abc"], "source STRING, value STRING")
    plan = vocabulary.vocabulary_overlap(df)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan
