"""The language model and its borders come from all labelled texts. The texts are made up."""

import numpy as np

from lextally.llm import language


def test_every_text_teaches(spark):
    text = "abc abd"
    model = language.train_language_model(spark.range(3000).selectExpr("id AS doc_id", f"'{text}' AS text", "'xx' AS lang"))
    counts = 0.5 + np.bincount(language._buckets([text] * 3000)[1], minlength=language._BUCKETS)
    assert np.allclose(model.blocks[0].value[0], np.log(counts / counts.sum()), atol=0.01)


def test_the_worst_of_all_texts_sets_the_border(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "IF(id = 7, 'zq jx wv', 'the cat sat') AS text", "'xx' AS lang")
    model = language.train_language_model(docs.where("doc_id <> 7"))
    assert np.isclose(language._fit_borders(docs, model)["xx"], model.predict(["the cat sat", "zq jx wv"])[2][1])
