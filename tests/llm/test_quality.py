"""The quality classifier by its accuracy on texts it hasn't seen. All texts are made up."""

import random

import numpy as np
import pytest

from lextally.llm.quality import document_quality, score_quality, train_quality_model

SCHEMA = "doc_id BIGINT, text STRING, quality STRING, bucket INT"


def page(rng, good):
    words = ["".join(rng.choices("abcdeéiorst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([lambda: " ".join(w.upper() + "!!" for w in words), lambda: " | ".join(words), lambda: (words[0] + " ") * 30])()


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(2)
    pages = [(i, page(rng, i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*pages, (700, None), (701, ""), (None, "a b"), pages[0]]], SCHEMA)
    labels = [(i, int(i % 3 > 0)) for i in range(400)] + [(401, None), (None, 1), (0, 0), (9999, 1)]
    return docs, spark.createDataFrame(labels, "doc_id BIGINT, quality INT")


def test_unseen_texts(tables):
    docs, labels = tables
    weights = train_quality_model(docs, labels)
    found = score_quality(docs, weights)
    assert found.columns == [*docs.columns, "score"]
    rows = found.collect()
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    unseen = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows if r.doc_id and 400 <= r.doc_id < 600]
    assert np.mean(unseen) > 0.97
    assert len({r.score for r in rows if r.doc_id in (700, 701)}) == 1
    assert np.array_equal(weights, train_quality_model(docs.repartition(5), labels.repartition(3)))


def test_nothing_to_learn_from(tables):
    docs, labels = tables
    weights = train_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, weights).collect()} == {0.5}
    assert score_quality(docs.limit(0), weights).count() == 0


def test_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality IS NOT NULL")
    judged = document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in judged]) > 0.95
