"""Language identification with multinomial naive Bayes over character n-grams.

N-grams of letters are hashed into a fixed number of buckets. Training counts
buckets per language in Spark. The matrix of log probabilities is broadcast in blocks of
languages, and each batch of texts is scored block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.llm.staging import free_name, stored
from lextally.llm.text import mix
from lextally.sources.tables import read_table

UNKNOWN = "und"

_GRAMS = (1, 2, 3)
_BUCKETS = 1 << 15
_SPACE, _BORDER = ord(" "), ord("|")
_BLOCK_CHARS = 500_000
# A mean over n n-grams scatters with 1/sqrt(n): short texts are granted about two
# standard deviations.
_SCATTER = 6.0
# Texts that fit a language less than this below the middle one of its own are taken for
# it, and at least so many of its own texts are needed to tell.
_LEEWAY = 1.5
_LEAST_TEXTS = 10
_BLOCK_LANGUAGES = 64


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: its letter in lower case, or a space."""
    chars = map(chr, range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else _SPACE for c in chars], np.uint32)


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text index and the bucket of every n-gram, and whether each text has a
    letter. A run of other characters counts as one space; no n-gram crosses texts."""
    codes = np.frombuffer("".join(f" {t} \0" for t in texts).encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum([len(t) + 3 for t in texts]) - 1
    chars = _letters()[codes]
    chars[ends] = _BORDER
    owner = np.zeros(len(chars), np.int64)
    owner[ends[:-1] + 1] = 1
    owner = np.cumsum(owner)
    has_letter = np.bincount(owner, (chars != _SPACE) & (chars != _BORDER), minlength=len(texts)) > 0
    keep = chars != _SPACE
    keep[1:] |= chars[:-1] != _SPACE
    chars, owner = chars[keep].astype(np.uint64), owner[keep]
    whose, found = [], []
    for n in _GRAMS:
        run, inside = np.zeros(max(len(chars) - n + 1, 0), np.uint64), True
        for k in range(n):
            part = chars[k : len(chars) - n + 1 + k]
            run = run * np.uint64(0x110001) + part
            inside = inside & (part != _BORDER)
        whose.append(owner[: len(run)][inside])
        found.append((mix(run[inside], n) % np.uint64(_BUCKETS)).astype(np.int64))
    return np.concatenate(whose), np.concatenate(found), has_letter


@dataclass
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    blocks: list[Broadcast]  # one row per language and one column per bucket in each

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[float]]:
        """The likeliest language of each text, its posterior probability, and how well
        the text fits it: the mean log-likelihood of an n-gram, raised for short texts."""
        names, scores, fits = [], [], []
        for block in _blocks(texts):
            owner, bucket, has_letter = _buckets(block)
            best, top, mass = np.zeros(len(block), np.int64), np.full(len(block), -np.inf), np.zeros(len(block))
            first = 0
            for chances in (b.value for b in self.blocks):
                total = np.stack([np.bincount(owner, c[bucket], minlength=len(block)) for c in chances], axis=1)
                total += self.log_priors[first : first + len(chances)]
                high = np.maximum(top, total.max(axis=1))
                best = np.where(high > top, first + total.argmax(axis=1), best)
                mass = mass * np.exp(top - high) + np.exp(total - high[:, None]).sum(axis=1)
                top, first = high, first + len(chances)
            chance = 1 / mass
            names += [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
            scores += np.where(has_letter, chance, 0.0).tolist()
            n_grams = np.bincount(owner, minlength=len(block))
            fits += ((top - self.log_priors[best]) / n_grams + _SCATTER / np.sqrt(n_grams)).tolist()
        return names, scores, fits


def _bucket_rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for lang, count in totals.items():
        bucket = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(bucket), pa.string()), pa.array(bucket), pa.array(count[bucket])],
            ["lang", "bucket", "n"],
        )


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang in sorted(texts):
            if lang not in totals and len(totals) >= _BLOCK_LANGUAGES:
                yield from _bucket_rows(totals)
                totals.clear()
            count = totals.setdefault(lang, np.zeros(_BUCKETS, np.int64))
            for block in _blocks(texts[lang]):
                count += np.bincount(_buckets(block)[1], minlength=_BUCKETS)
    yield from _bucket_rows(totals)


def train_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Fit the model to all of ``labelled`` (``text``, ``lang``). Rows with a null text or
    language teach nothing. None if no row is left."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = labelled.groupBy("lang").count()
    counted = labelled.mapInArrow(_count_buckets, "lang STRING, bucket BIGINT, n BIGINT")
    counted = stored(counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "language-buckets")
    known = {r["lang"]: r["count"] for r in sizes.join(counted, "lang", "left_semi").collect()}
    if not known:
        return None
    languages = sorted(known)
    blocks = []
    for first in range(0, len(languages), _BLOCK_LANGUAGES):
        names = languages[first : first + _BLOCK_LANGUAGES]
        table = counted.where(F.col("lang").isin(names)).toPandas()
        counts = np.full((len(names), _BUCKETS), 0.5)
        counts[table["lang"].map({lang: i for i, lang in enumerate(names)}), table["bucket"]] += table["n"]
        chances = np.log(counts / counts.sum(axis=1, keepdims=True))
        blocks.append(labelled.sparkSession.sparkContext.broadcast(chances))
    share = np.array([known[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(share / share.sum()), blocks)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Rows of ``docs`` (any columns, ``text`` among them) with ``lang_pred`` and
    ``score``, the posterior probability of that language.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if there is no model. Rows are judged by their text alone."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, _ = model.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    name = free_name(docs, "guess")
    guessed = docs.withColumn(name, F.arrow_udf(predict, "lang STRING, score DOUBLE")("text"))
    guess = F.col(name)
    return guessed.select(*docs.columns, guess["lang"].alias("lang_pred"), guess["score"].alias("score"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def _fit_borders(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language, how well a text must fit it to be taken for one: no better than
    the worst of its own texts in ``labelled``, which the model must not have learned
    from. Languages with too few such texts have no border."""
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")

    def own_fit(texts: pa.Array, langs: pa.Array) -> pa.Array:
        names, _, fits = model.predict(texts.to_pylist())
        return pa.array([f if n == l else None for n, l, f in zip(names, langs.to_pylist(), fits)], pa.float64())

    fits = labelled.select("lang", F.arrow_udf(own_fit, "DOUBLE")("text", "lang").alias("fit"))
    # A median keeps every different value: rounded, they are few for any number of texts.
    middle = F.median(F.round("fit", 4)).alias("mid")
    found = fits.groupBy("lang").agg(F.count("fit").alias("n"), F.min("fit").alias("low"), middle)
    return {r.lang: min(r.low, r.mid - _LEEWAY) for r in found.where(F.col("n") >= _LEAST_TEXTS).collect()}


def known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that its own labels teach. A text
    that fits even its likeliest language worse than labelled texts do is in none. If no row
    has a label, nothing tells which languages are known, and all rows stay."""
    model = train_language_model(docs.where(~held_out()))
    if model is None:
        return docs
    borders = _fit_borders(docs.where(held_out()), model)

    def known(texts: pa.Array) -> pa.Array:
        names, _, fits = model.predict(texts.to_pylist())
        return pa.array([n != UNKNOWN and f >= borders.get(n, -np.inf) for n, f in zip(names, fits)], pa.bool_())

    return docs.where(F.arrow_udf(known, "BOOLEAN")("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
