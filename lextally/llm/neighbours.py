"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is split again and again until every cluster is small; the centroids
define posting lists of similar size. A vector near a border is replicated to several
lists. Centroids are searched over an in-memory neighbour graph, and a query reads only
the lists whose centroids are not much farther than the nearest one.

The sample is bounded, so in a large table its lists get long. The task that holds a long
list splits it again in the same way, with centroids and a graph of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.llm.staging import stored
from lextally.sources.tables import read_table

_DEGREE, _FAR_LINKS, _PIVOTS = 24, 8, 64
# A narrower search too often misses the nearest centroid.
_BEAM = 16
# A list longer than this many times the wanted size is split again.
_LONG = 8
# The vectors of one list that a task holds at most, on average.
_SHARD_VECTORS = 65_536


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of ``a`` and rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1), 0)


def balanced_centroids(sample: np.ndarray, size: int, seed: int = 5) -> np.ndarray:
    """Centroids of clusters of at most ``size`` sample vectors: k-means splits a larger
    cluster into up to eight until none is left. Equal vectors stay together."""
    rng, centroids, waiting = np.random.default_rng(seed), [], [sample]
    while waiting:
        rows = waiting.pop()
        if len(rows) > size:
            k = min(8, -(-len(rows) // size))
            centres = rows[rng.choice(len(rows), k, replace=False)]
            for _ in range(8):
                nearest = _distances(rows, centres).argmin(axis=1)
                used = np.unique(nearest)
                centres = np.stack([rows[nearest == c].mean(axis=0) for c in used])
            nearest = _distances(rows, centres).argmin(axis=1)
            parts = [rows[nearest == c] for c in np.unique(nearest)]
            if len(parts) > 1:
                waiting += parts
                continue
        centroids.append(rows.mean(axis=0))
    return np.array(centroids)


@dataclass
class CentroidGraph:
    """Centroids linked to their nearest ones, searched best first from fixed pivots. A few
    links to any others lead out of groups of centroids that only know each other."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidGraph:
        degree, links = min(_DEGREE, len(centroids)), []
        for first in range(0, len(centroids), 1024):
            near = _distances(centroids[first : first + 1024], centroids)
            links.append(np.argpartition(near, degree - 1, axis=1)[:, :degree])
        far = np.random.default_rng(9).integers(0, len(centroids), (len(centroids), _FAR_LINKS))
        links = np.sort(np.concatenate([np.concatenate(links), far], axis=1), axis=1)
        # A link met twice becomes one to the centroid itself, which no search follows.
        again = np.diff(links, axis=1, prepend=-1) == 0
        return cls(centroids, np.where(again, np.arange(len(centroids))[:, None], links))

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each vector, nearest first, and their
        distances. All vectors take their steps together: each expands its nearest
        centroid not expanded yet, until its best ``width`` are all expanded."""
        n, k = len(vectors), len(self.centroids)
        width = min(width, k)
        pivots = np.unique(np.linspace(0, k - 1, max(_PIVOTS, width)).astype(np.int64))
        found = np.broadcast_to(pivots, (n, len(pivots))).copy()
        near = _distances(vectors, self.centroids[pivots])
        seen = np.zeros((n, k), bool)
        seen[:, pivots] = True
        expanded = np.zeros(found.shape, bool)
        rows = np.arange(n)
        while True:
            order = np.argsort(near, axis=1, kind="stable")[:, :width]
            found, near, expanded = (np.take_along_axis(x, order, 1) for x in (found, near, expanded))
            step = np.where(expanded | np.isinf(near), np.inf, near).argmin(axis=1)
            active = ~expanded[rows, step] & np.isfinite(near[rows, step])
            if not active.any():
                return found, np.sqrt(near)
            expanded[rows[active], step[active]] = True
            links = self.links[found[rows, step]]
            fresh = ~seen[rows[:, None], links] & active[:, None]
            seen[rows[:, None], links] |= active[:, None]
            away = ((self.centroids[links] - vectors[:, None]) ** 2).sum(axis=2)
            found = np.concatenate([found, links], axis=1)
            near = np.concatenate([near, np.where(fresh, away, np.inf)], axis=1)
            expanded = np.concatenate([expanded, np.zeros(links.shape, bool)], axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(column), -1)


@dataclass
class Reach:
    """To how many lists a vector goes at most, and how much farther than the nearest
    centroid theirs may be."""

    lists: int
    ratio: float

    def assign(self, graph: CentroidGraph, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the lists they belong to."""
        rows, lists = [], []
        for first in range(0, len(vectors), 1024):
            found, far = graph.search(vectors[first : first + 1024], max(self.lists, _BEAM))
            found, far = found[:, : self.lists], far[:, : self.lists]
            row, column = np.nonzero(far <= self.ratio * far[:, :1])
            rows.append(row + first)
            lists.append(found[row, column])
        return np.concatenate(rows), np.concatenate(lists)


def _assigner(shared, reach: Reach):
    """Each vector with every list it belongs to."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1024):
                batch = whole.slice(first, 1024)
                row, lists = reach.assign(shared.value, _matrix(batch["embedding"]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(lists.astype(np.int32)),
                        *(c.take(pa.array(row)) for c in (batch["vec_id"], batch["embedding"])),
                    ],
                    ["list", "vec_id", "embedding"],
                )

    return assign


def _candidates(vectors: np.ndarray, wanted: np.ndarray, size: int, stored_in: Reach, read: Reach) -> Iterator[np.ndarray]:
    """For each row of ``wanted``, the rows of ``vectors`` to compare it with: all of a
    short list, those of the nearest parts of a long one."""
    if len(vectors) <= _LONG * size:
        yield from (np.arange(len(vectors)) for _ in wanted)
        return
    graph = CentroidGraph.build(balanced_centroids(vectors, size))
    rows, parts = stored_in.assign(graph, vectors)
    rows, parts = rows[np.argsort(parts, kind="stable")], np.sort(parts)
    bounds = np.searchsorted(parts, np.arange(len(graph.centroids) + 1))
    queries, probed = read.assign(graph, wanted)
    for own in np.split(probed, np.searchsorted(queries, np.arange(1, len(wanted)))):
        yield np.unique(np.concatenate([rows[bounds[p] : bounds[p + 1]] for p in own]))


def _searcher(k: int, size: int, stored_in: Reach, read: Reach):
    def search(postings: pa.Table, queries: pa.Table) -> pa.Table:
        """The ``k`` nearest postings found for each query in one shard of a list."""
        out: list[list[np.ndarray]] = [[], [], []]
        if postings.num_rows and queries.num_rows:
            all_ids = postings["vec_id"].to_numpy()
            vectors = _matrix(postings["embedding"].combine_chunks())
            wanted = _matrix(queries["embedding"].combine_chunks())
            near_rows = _candidates(vectors, wanted, size, stored_in, read)
            for probe, query, rows in zip(queries["vec_id"].to_pylist(), wanted, near_rows):
                ids = all_ids[rows]
                far = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                if len(far) > k:
                    near = np.flatnonzero(far <= np.partition(far, k - 1)[k - 1])
                else:
                    near = np.arange(len(far))
                near = near[np.lexsort((ids[near], far[near]))][:k]
                for column, part in zip(out, (np.full(len(near), probe), ids[near], far[near])):
                    column.append(part)
        columns = [np.concatenate(c) if c else np.zeros(0) for c in out]
        types = [pa.int64(), pa.int64(), pa.float64()]
        return pa.table([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types)], ["probe", "vec_id", "score"])

    return search


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without null or non-finite components that aren't zero, all of the length
    that most of them have (the smaller one, if two are as frequent)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    )
    length = F.size("embedding")
    common = usable.groupBy(length.alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.where(length == (common["n"] if common else 0))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    list_size: int = 256,
    sample_size: int = 50_000,
    replica_ratio: float = 1.15,
    max_replicas: int = 6,
    probe_ratio: float = 1.8,
    max_probes: int = 64,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (Euclidean distance) of the
    ``k`` nearest vectors found for each row of ``queries``, ties to the smaller id.

    Both tables hold ``vec_id`` and ``embedding``; other columns are ignored, and a query is
    no neighbour of itself. The index is fitted on the ``sample_size`` vectors with the
    smallest hashes, and holds every vector. Lists that are long because the table is much
    larger than the sample are split again where they are searched, into parts of about
    ``list_size`` vectors.

    Vectors that are null, zero, of an unusual length, or hold null or non-finite components
    take no part. Of equal vectors only the ``k + 1`` smallest ids can matter, so only those
    are indexed, and equal queries are searched once. Repeated rows count once. Fewer
    candidates than ``k`` give fewer rows, an empty table none."""
    spark = vectors.sparkSession
    vectors = _usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = vectors.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= k + 1)
    indexed = stored(indexed.select("vec_id", "embedding").distinct(), "neighbours-vectors")
    n = indexed.count()
    sample = indexed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).select("embedding").toArrow()
    if not n:
        return spark.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    rows = _matrix(sample["embedding"].combine_chunks())
    graph = CentroidGraph.build(balanced_centroids(rows, max(1, min(list_size, len(rows) * list_size // n + 16))))
    shared = spark.sparkContext.broadcast(graph)

    kept_in, read = Reach(max_replicas, replica_ratio), Reach(max_probes, probe_ratio)
    shards = -(-n * max_replicas // (_SHARD_VECTORS * len(graph.centroids)))
    schema = "list INT, vec_id BIGINT, embedding ARRAY<FLOAT>"
    postings = indexed.mapInArrow(_assigner(shared, kept_in), schema)
    postings = postings.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))

    asked = _usable(queries)
    probes = stored(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id")), "neighbours-queries")
    members = asked.join(probes.withColumnRenamed("vec_id", "probe"), "embedding").select(
        F.col("vec_id").alias("query_id"), "probe"
    )
    routed = probes.select("vec_id", "embedding").mapInArrow(_assigner(shared, read), schema)
    routed = routed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = (
        postings.groupBy("list", "shard")
        .cogroup(routed.groupBy("list", "shard"))
        .applyInArrow(_searcher(k + 1, list_size, kept_in, read), "probe BIGINT, vec_id BIGINT, score DOUBLE")
    )
    best = Window.partitionBy("probe").orderBy("score", "vec_id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    answers = members.distinct().join(found, "probe").where("vec_id != query_id")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
