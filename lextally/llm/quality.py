"""Text quality from a logistic regression over hashed word n-grams.

A text is described by how frequent each n-gram is in it: of its words, and of their
forms (letters, capitals, digits, signs, and whether a word repeats the one before), which
tell something about words never seen in training. The weights are trained with
follow-the-regularised-leader updates, which leave most of them at zero, and a text's score
is a sparse dot product with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.llm.text import blocks, mix, utf8, word_spans
from lextally.sources.tables import read_table

_BUCKETS = 1 << 18
_WORDS, _FORMS = 2, 3
_BIAS = 0  # the bucket that every text has

# Learning rate, its damping, and the pulls of all weights towards zero.
_RATE, _DAMPING, _L1, _L2 = 2.0, 0.1, 0.002, 0.001
_EPOCHS = 3

# Kinds of bytes: small letters, capitals, digits, signs, parts of other characters.
_KIND = np.array(
    [4 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 3 for b in range(256)]
)


def _n_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text index, the bucket and the share in its text of every n-gram."""
    words, start, end, bounds = word_spans(data, offsets)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    again = np.zeros(len(words), np.uint64)
    again[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    kinds = _KIND[data]
    long = np.minimum(end - start, 2).astype(np.uint64)
    form = ((kinds[start] * 5 + kinds[np.minimum(start + 1, end - 1)]) * 5 + kinds[end - 1]).astype(np.uint64)
    form = mix(form * np.uint64(8) + long * np.uint64(2) + again)
    whose, found, shares = [np.arange(len(offsets) - 1)], [np.full(len(offsets) - 1, _BIAS)], [np.ones(len(offsets) - 1)]
    for salt, (items, longest) in enumerate(((words, _WORDS), (form, _FORMS))):
        run = items
        for n in range(1, longest + 1):
            if n > 1:
                run = mix(run[:-1], n) + items[n - 1 :]
            inside = owner[: len(run)] == owner[n - 1 :]
            of = owner[: len(run)][inside]
            whose.append(of)
            found.append((mix(run[inside], 10 * salt + n) % np.uint64(_BUCKETS - 1)).astype(np.int64) + 1)
            shares.append(1 / np.bincount(of, minlength=len(offsets))[of])
            if len(run) < 2:
                break
    return np.concatenate(whose), np.concatenate(found), np.concatenate(shares)


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: their number, then text index, bucket and share of each n-gram."""
    data, offsets = utf8(texts)
    for first, last in blocks(offsets):
        at = offsets[first : last + 1]
        yield last - first, *_n_grams(data[at[0] : at[-1]], at - at[0])


class Leader:
    """A logistic regression trained text by text. Each weight follows from the sum of its
    gradients so far, and stays zero until that sum outweighs the pull towards zero."""

    def __init__(self):
        self.sums, self.squares = np.zeros(_BUCKETS), np.zeros(_BUCKETS)

    def weights(self, at=slice(None)) -> np.ndarray:
        sums = self.sums[at]
        pull = (_DAMPING + np.sqrt(self.squares[at])) / _RATE + _L2
        return -np.sign(sums) * np.maximum(np.abs(sums) - _L1, 0) / pull

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(buckets)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - label) * values
        squares = self.squares[buckets]
        step = (np.sqrt(squares + gradient**2) - np.sqrt(squares)) / _RATE
        self.sums[buckets] += gradient - step * weights
        self.squares[buckets] = squares + gradient**2


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = []
    for batch in batches:
        labels = iter(batch["quality"].to_pylist())
        for n, owner, bucket, share in _features(batch["text"]):
            keys, place = np.unique(owner * _BUCKETS + bucket, return_inverse=True)
            values = np.bincount(place, share).astype(np.float32)
            cuts = np.searchsorted(keys, np.arange(n + 1) * _BUCKETS)
            for a, b in zip(cuts, cuts[1:]):
                examples.append(((keys[a:b] % _BUCKETS).astype(np.int32), values[a:b], next(labels)))
    leader = Leader()
    for _ in range(_EPOCHS):
        for example in examples:
            leader.learn(*example)
    weights = leader.weights()
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["bucket", "weight"])


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> np.ndarray:
    """The weights of a model fitted to ``docs`` (``doc_id``, ``text``) as ``labels``
    (``doc_id``, ``quality`` 0 or 1) mark them; one weight per bucket.

    It learns from at most ``per_label`` labels of either kind, those whose ``doc_id`` has
    the smallest hashes. Null ids, texts and labels teach nothing. Without any example, all
    weights are zero."""
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").select("doc_id", "quality").distinct()
    order = F.xxhash64("doc_id")
    zeros, ones = (known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(per_label) for q in (0, 1))
    examples = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(zeros.unionByName(ones)), "doc_id")
    examples = examples.repartition(1).sortWithinPartitions(order, "doc_id", "quality", F.xxhash64("text"))
    found = examples.select("text", "quality").mapInArrow(_train, "bucket BIGINT, weight DOUBLE").toPandas()
    weights = np.zeros(_BUCKETS)
    weights[found["bucket"].to_numpy(np.int64)] = found["weight"]
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of ``docs`` (``text`` among them) and ``score``, the chance between 0 and
    1 that the text is of good quality.

    A text without words, or a null one, gets the score that labels have on the whole. With
    an untrained model, every score is 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for n, owner, bucket, share in _features(texts):
            scores.append(np.bincount(owner, shared.value[bucket] * share, minlength=n))
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(scores), -35, 35))))

    return docs.select("*", F.arrow_udf(score, "DOUBLE")("text").alias("score"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from the table ``labels``."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    weights = train_quality_model(docs, labels.where(~held_out()))
    scored = score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), weights)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
