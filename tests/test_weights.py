"""Word weights of documents. The texts are made up."""

import math
from collections import Counter

from pyspark.sql import functions as F

from lextally.functions.text import tokens_of
from lextally.operators import weights


def test_words_are_counted_within_their_row(spark):
    texts = spark.createDataFrame([("b a b é b a",), ("x",), (" ",), (None,)], "text STRING").select(tokens_of("text").alias("t"))
    counts = texts.where(F.size("t") > 0).select(F.inline(weights._counted(F.col("t"))))
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, counts.collect())) == [("a", 2), ("b", 3), ("x", 1), ("é", 1)]


def test_rows_that_share_a_key_are_one_document(spark):
    rows = [(1, "a b a"), (1, "a c"), (2, "a"), (3, None), (None, "c"), (None, "c")]
    found = weights.word_weights(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    words = {1: Counter(a=3, b=1, c=1), 2: Counter(a=1), None: Counter(c=2)}
    spread = Counter(w for held in words.values() for w in held)
    assert {(r.doc_id, r.word): (r.cnt, r.n_docs) for r in found} == {(d, w): (n, spread[w]) for d, c in words.items() for w, n in c.items()}
    assert all(math.isclose(r.weight, r.cnt * math.log(3 / r.n_docs), abs_tol=1e-9) for r in found)
