"""Ranked lexical search over posting lists that are blocked by similarity.

Documents are indexed in segments. In a segment, every term has a list of the documents
holding it. Documents of a list that resemble each other share a block, and each block
keeps a summary: the largest weight that any of its documents gives to each term. A query
added up over a summary is a bound that no document of the block exceeds, so a block is
skipped only if its bound is below the query's ``k``-th best score so far. All others are
scored in full, and the ranking is exact.

Queries are searched in groups of bounded size. Only terms of the group at hand are
indexed, as no other term adds to a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.llm.staging import stored
from lextally.sources.tables import read_table

# Terms are runs of ASCII letters, digits and bytes above 127; A-Z count as a-z.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)

_SEGMENT_DOCS = 2048
_BLOCK_DOCS = 64
# Blocks of a query that are scored before its threshold is looked at again.
_STEP_BLOCKS = 16
_SKETCH = 32
# Distinct terms that one group of queries brings along. A single query may exceed it.
_GROUP_TERMS = 8192


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _term_counter(numbers: dict[bytes, int]):
    """Each text's number of terms, and how often it holds each of the numbered ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch["text"]:
                found = terms_of(text.as_py())
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                terms += held.keys()
                counts += held.values()
                ends.append(len(terms))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64())]
                + [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)],
                ["doc_id", "size", "terms", "counts"],
            )

    return count


def _joined(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several ranges, one after the other."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


@dataclass
class Vectors:
    """Sparse rows: the terms and weights of row ``i`` start at ``starts[i]``."""

    starts: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        """The product of each of the (never empty) ``rows`` with a dense ``query``."""
        sizes = self.sizes[rows]
        at = _joined(self.starts[rows], sizes)
        return np.add.reduceat(query[self.terms[at]] * self.weights[at], np.cumsum(sizes) - sizes)


@dataclass
class Segment:
    """The index of some documents: their vectors, and each term's blocks."""

    ids: np.ndarray
    vectors: Vectors
    list_starts: np.ndarray  # the first block of each term, plus the number of blocks
    summaries: Vectors
    block_starts: np.ndarray
    block_sizes: np.ndarray
    members: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: Vectors, n_terms: int) -> Segment:
        owner = np.repeat(np.arange(len(ids)), vectors.sizes)
        table = np.zeros((len(ids), n_terms), np.int32)
        table[owner, vectors.terms] = vectors.weights
        # Random signs keep the angles between documents in far fewer columns.
        signs = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (n_terms, _SKETCH))
        sketch = np.stack([np.add.reduceat(c, vectors.starts) for c in (signs[vectors.terms] * vectors.weights[:, None]).T], axis=1)
        sketch /= np.linalg.norm(sketch, axis=1, keepdims=True) + 1e-9

        order = np.argsort(vectors.terms, kind="stable")
        cuts = np.searchsorted(vectors.terms[order], np.arange(n_terms + 1))
        list_starts, members, sizes, terms, weights = [0], [], [], [], []
        for a, b in zip(cuts, cuts[1:]):
            docs = owner[order[a:b]]
            pivots = docs[:: _BLOCK_DOCS]
            if len(pivots) > 1:
                nearest = (sketch[docs] @ sketch[pivots].T).argmax(axis=1)
                by_pivot = np.argsort(nearest, kind="stable")
                blocks = np.split(docs[by_pivot], np.flatnonzero(np.diff(nearest[by_pivot])) + 1)
            else:
                blocks = [docs] if len(docs) else []
            for block in blocks:
                largest = table[block].max(axis=0)
                held = np.flatnonzero(largest)
                members.append(block)
                sizes.append(len(held))
                terms.append(held.astype(np.int32))
                weights.append(largest[held])
            list_starts.append(len(sizes))
        sizes, docs_in = np.array(sizes), np.array([len(m) for m in members])
        summaries = Vectors(np.cumsum(sizes) - sizes, sizes, np.concatenate(terms), np.concatenate(weights))
        return cls(
            ids, vectors, np.array(list_starts), summaries, np.cumsum(docs_in) - docs_in, docs_in, np.concatenate(members)
        )

    def search(self, terms: np.ndarray, query: np.ndarray, best: np.ndarray, k: int) -> np.ndarray:
        """``best`` (rows of score and id, best first) after this segment's documents."""
        first, last = self.list_starts[terms], self.list_starts[terms + 1]
        blocks = _joined(first, last - first)
        if not len(blocks):
            return best
        bounds = self.summaries.scores(blocks, query)
        order = np.argsort(-bounds, kind="stable")
        blocks, bounds = blocks[order], bounds[order]
        seen = np.zeros(len(self.ids), bool)
        for step in range(0, len(blocks), _STEP_BLOCKS):
            # An equal score can still win by a smaller id.
            least = best[-1, 0] if len(best) == k else 1
            chosen = blocks[step : step + _STEP_BLOCKS][bounds[step : step + _STEP_BLOCKS] >= least]
            if not len(chosen):
                break
            docs = np.unique(self.members[_joined(self.block_starts[chosen], self.block_sizes[chosen])])
            docs = docs[~seen[docs]]
            if len(docs):
                seen[docs] = True
                scores = self.vectors.scores(docs, query)
                good = scores >= least
                best = np.concatenate([best, np.stack([scores[good], self.ids[docs[good]]], axis=1)])
                best = best[np.lexsort((best[:, 1], -best[:, 0]))][:k]
        return best


def _searcher(queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int, k: int):
    """The best ``k`` documents of one task for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((0, 2), np.int64) for _ in queries]
        dense = np.zeros(len(weights), np.int64)
        for whole in batches:
            for first in range(0, whole.num_rows, _SEGMENT_DOCS):
                batch = whole.slice(first, _SEGMENT_DOCS)
                sizes = np.diff(batch["terms"].offsets.to_numpy()).astype(np.int64)
                terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                length = 10 + 90 * batch["size"].to_numpy() * n_docs // n_terms
                weight = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, sizes))
                vectors = Vectors(np.cumsum(sizes) - sizes, sizes, terms, weight)
                segment = Segment.build(batch["doc_id"].to_numpy(), vectors, len(weights))
                for i, (_, asked) in enumerate(queries):
                    dense[asked] = weights[asked]
                    best[i] = segment.search(asked, dense, best[i], k)
                    dense[asked] = 0
        rows = np.concatenate([np.zeros((0, 2), np.int64), *best])
        numbers = np.repeat([number for number, _ in queries], [len(b) for b in best]).astype(np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), pa.array(rows[:, 1]), pa.array(rows[:, 0])], ["number", "doc_id", "score"]
        )

    return search


def _query_groups(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Queries (``number``, ``text``) with their distinct terms, in groups of bounded size."""
    group, size = [], 0
    for item in items.toLocalIterator():
        terms = sorted(set(terms_of(item.text)))
        if group and size + len(terms) > _GROUP_TERMS:
            yield group
            group, size = [], 0
        group.append((item.number, terms))
        size += len(terms)
    if group:
        yield group


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best documents of
    ``docs`` (``doc_id``, ``text``) for each row of ``queries`` (``item_id``, ``text``), equal
    scores by ascending ``doc_id``. Other columns are ignored.

    A query's terms count once each. A rare term weighs more than a frequent one, and
    further occurrences in a document add less and less, the more so the longer it is. All
    arithmetic is in whole numbers, so results don't depend on how rows are dealt out.

    Null texts have no terms; a query without any, or whose terms no document holds, gives
    no rows. Queries that share an ``item_id`` (or have none) are one query of all their
    terms. Repeated documents are ranked one by one. A document without ``doc_id`` counts in
    the statistics, but as nothing could name it, it isn't returned."""
    spark = docs.sparkSession
    items = queries.groupBy("item_id").agg(F.array_join(F.collect_list("text"), " ").alias("text"))
    items = stored(items.withColumn("number", F.monotonically_increasing_id()), "search-queries")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    results = spark.createDataFrame([], "number BIGINT, doc_id BIGINT, score BIGINT")
    for group in _query_groups(items.select("number", "text")):
        numbers = {t: i for i, t in enumerate(sorted({t for _, terms in group for t in terms}))}
        asked = [(number, np.array([numbers[t] for t in terms], np.int64)) for number, terms in group if terms]
        if not asked:
            continue
        counted = docs.mapInArrow(
            _term_counter(numbers), "doc_id BIGINT, size BIGINT, terms ARRAY<INT>, counts ARRAY<INT>"
        )
        counted = stored(counted, "search-terms")
        n_docs, n_terms = counted.where("size > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        holding = np.zeros(len(numbers), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row.term] = row["count"]
        weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
        held = counted.where("size(terms) > 0 AND doc_id IS NOT NULL")
        found = held.mapInArrow(
            _searcher(asked, weights, n_docs, n_terms, k), "number BIGINT, doc_id BIGINT, score BIGINT"
        )
        results = results.unionByName(stored(found, "search-results"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    best = results.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(items.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    docs, items = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_documents(docs, items)
