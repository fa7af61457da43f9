"""No text gets lost where rows share an id, have none, or come with columns named as those
that the stages use inside. All texts are made up."""

import random

import numpy as np
import pytest

import corpus_pipeline
from lextally.llm import exact_dedup, language, mixing, near_dedup, packing, repeated_passages
from lextally.llm.tokens import TextEncoder, tokenizer_file

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, row STRING, times INT, guess STRING, _row STRING"


@pytest.fixture(scope="module")
def texts():
    """Twelve unlike texts; number 12 is a near copy of number 0."""
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=120)) for _ in range(12)]
    return [*made, made[0] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    ids = [3, 7, 7, None, None, None, 7, 8, 8, 9, 10, 11, 7]
    rows = [(i, t, "aa", "s", "r", 1, "g", "u") for i, t in zip(ids, texts)]
    return spark.createDataFrame([*rows, rows[4], rows[8]], SCHEMA)


def test_stages_keep_every_text(docs, texts):
    for stage, left in (
        (exact_dedup.drop_exact_duplicates, texts),
        (mixing.repeat_documents, None),
        (language.known_language, None),
    ):
        kept = stage(docs)
        assert kept.columns == docs.columns
        found = [r.text for r in kept.collect()]
        assert set(found) == set(texts)
        assert left is None or len(found) == len(left)
    near = near_dedup.drop_near_duplicates(docs)
    assert near.columns == docs.columns
    found = sorted(r.text for r in near.collect())
    assert found in (sorted(texts[:12]), sorted(texts[1:]))


def test_near_duplicates_under_one_id(docs, texts):
    found = near_dedup.near_duplicates(docs).collect()
    assert len(found) == 15
    # Texts 0 and 12 are alike: their ids are 3 and 7. No other text with id 7 is.
    assert sorted((r.doc_id, r.component_id) for r in found if r.doc_id in (3, 7)) == [(3, 3), (7, 3), (7, 7), (7, 7), (7, 7)]
    assert all(r.component_id is None and not r.kept for r in found if r.doc_id is None)


def test_exact_duplicates_under_one_id(spark):
    docs = spark.createDataFrame([(7, "g h"), (7, "g h "), (None, "x"), (None, "x ")], "doc_id BIGINT, text STRING")
    assert sorted(r.kept for r in exact_dedup.exact_duplicates(docs).collect()) == [False, False, True, True]


@pytest.mark.parametrize("bound", [20_000, 1])
def test_repeated_passages_without_ids(spark, texts, monkeypatch, bound):
    monkeypatch.setattr(repeated_passages, "_GROUP_REGIONS", bound)
    shared = texts[1][:500]
    bodies = [f"{texts[2]}{shared}{texts[3]}", f"{texts[4]}{shared}", texts[5], f"{shared}{texts[6]}"]
    docs = spark.createDataFrame([(i, t) for i, t in zip([None, None, 4, 4], bodies)], "doc_id BIGINT, text STRING")
    strings = [t[i : i + 400] for t in bodies for i in range(len(t) - 399)]
    again = {s for s in strings if strings.count(s) > 1}
    expected = []
    for body in bodies:
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - 399):
            if body[i : i + 400] in again:
                gone[i : i + 400] = True
        expected.append("".join(c for c, g in zip(body, gone) if not g).encode())
    found = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted(bytes(r.kept) for r in found) == sorted(expected)


def test_remaining_text_can_be_read(spark, texts, tmp_dir):
    """é and © end in the same byte, so the second passage begins inside them."""
    shared, accented = texts[1][:450], texts[7][:450]
    bodies = {
        1: (f"{texts[2]}{shared}<", f"{texts[2]}<"),
        2: (f">{shared}{texts[3]}", f">{texts[3]}"),
        3: (f"{texts[4]}é{accented}<", f"{texts[4]}\ufffd<"),
        4: (f"{texts[5]}©{accented}>", f"{texts[5]}\ufffd>"),
        5: (texts[8], texts[8]),
        6: (None, ""),
    }
    docs = spark.createDataFrame([(i, t) for i, (t, _) in bodies.items()], "doc_id BIGINT, text STRING")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    found = repeated_passages.document_remainders(spark, tmp_dir).collect()
    assert {r.doc_id: r.text for r in found} == {i: left for i, (_, left) in bodies.items()}


def test_packing_merges_over_all_tasks(spark, monkeypatch):
    """Sequences that start out alone in 64 tasks end up together. Blocks of 16 items still
    leave several tasks at the last level."""
    docs = spark.createDataFrame([(i, "a b c d e f g h") for i in range(64)], "doc_id BIGINT, text STRING").repartition(64, "doc_id")
    tokens = len(next(TextEncoder(tokenizer_file()).encode(["a b c d e f g h"]))) // 4 + 1
    packed = packing.pack_documents(docs, tokenizer_file(), capacity=4 * tokens).collect()
    assert len({r.sequence_id for r in packed}) == 16 and len(packed) == 64
    monkeypatch.setattr(packing, "_BLOCK_ITEMS", 16)
    packed = packing.pack_documents(docs, tokenizer_file(), capacity=4 * tokens).collect()
    assert len({r.sequence_id for r in packed}) <= 20 and len(packed) == 64


def test_pipeline_result(spark, tmp_dir, texts):
    """One document of each group of copies arrives, whole, as often as its source is taken."""
    rows = [(i, t, "aa", "s1" if i % 2 else "s2") for i, t in enumerate([*texts, texts[3], texts[4] + "\n"])]
    spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING").write.parquet(f"{tmp_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, tmp_dir).collect()
    encoder = TextEncoder(tokenizer_file())
    lengths = {i: len(next(encoder.encode([t]))) // 4 + 1 for i, t, *_ in rows}
    kept = {p.doc_id for p in pieces}
    # Of copies, one stays. Mixing may leave out a few documents, and repeats others.
    assert len(kept & {0, 12}) <= 1 and len(kept & {3, 13}) <= 1 and len(kept & {4, 14}) <= 1
    assert len(kept) >= 8
    copies = {i: sum(p.doc_id == i and p.start == 0 for p in pieces) for i in kept}
    assert all(sum(p.length for p in pieces if p.doc_id == i) == copies[i] * lengths[i] for i in kept)
    assert max(copies.values()) <= 3
