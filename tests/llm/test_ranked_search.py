"""Ranked search against scores of every document, worked out in plain Python. All texts
are made up."""

import math
import random
import re
from collections import Counter

import pytest

from lextally.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def ranked(docs, queries, k):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    asked = {}
    for item, text in queries:
        asked.setdefault(item, set()).update(terms_of(text))
    for item, terms in asked.items():
        scores = []
        for doc_id, c in counts:
            length = 10 + 90 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms & set(c)
            )
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        yield from ((item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k]))


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("Re", "na", "é", "7", "STO") for b in ("", "ma", "li", "X", "ñ", "9")]
    docs = [(i, " ".join(rng.choices(words, range(1, 31), k=rng.choice([1, 9, 60])))) for i in rng.sample(range(900), 300)]
    docs += [(901, None), (902, ""), (903, "--- !"), (None, "rema rema"), docs[0], (904, docs[1][1]), (905, "remali " * 5000)]
    queries = [(i, "; ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(12)]
    return docs, [*queries, (3, "neverheld Re"), queries[5], (20, None), (21, "?"), (22, "neverheld"), (None, "rema")]


@pytest.mark.parametrize("bound", [10_000, 5])
def test_ranking_equals_scores_of_all_documents(spark, tables, monkeypatch, bound):
    """Small segments, blocks and query groups give the same ranking."""
    if bound == 5:
        for name, size in (("_GROUP_TERMS", 5), ("_SEGMENT_DOCS", 40), ("_BLOCK_DOCS", 4), ("_STEP_BLOCKS", 2)):
            monkeypatch.setattr(ranked_search, name, size)
    docs, queries = tables
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id BIGINT, text STRING, size INT, terms STRING")
    items = spark.createDataFrame([(i, t, "x") for i, t in queries], "item_id BIGINT, text STRING, number STRING")
    found = ranked_search.rank_documents(frame, items, k=4).collect()
    assert sorted(map(tuple, found), key=str) == sorted(ranked(docs, queries, 4), key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id BIGINT, item_id BIGINT, text STRING")
    one = spark.createDataFrame([(1, 1, "a b")], "doc_id BIGINT, item_id BIGINT, text STRING")
    assert ranked_search.rank_documents(none, one).count() == 0
    assert ranked_search.rank_documents(one, none).count() == 0


def test_blocks_are_skipped():
    """A document that outweighs all others makes blocks of weaker ones drop out."""
    import numpy as np

    ids = np.arange(512)
    terms, weights = np.zeros(512, np.int64), np.where(ids < 8, 900, 1)
    vectors = ranked_search.Vectors(ids, np.ones(512, np.int64), terms, weights)
    segment = ranked_search.Segment.build(ids, vectors, 1)
    best = np.array([[1000, 7], [950, 9]])
    assert segment.search(np.array([0]), np.array([1]), best, 2).tolist() == best.tolist()
