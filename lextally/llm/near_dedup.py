"""Near duplicates by similarity sketches, banding and exact verification.

A text's set of word shingles is sketched by rounds of hashed bin placement: in each
round every shingle falls into one bin, the smallest hash there fills the bin if it is
still empty, and after as many rounds as bins each round serves one bin alone, so
every coordinate fills. Texts that agree on a band of coordinates are candidates.

Candidates form families. Within a family, some texts (hubs) are compared with all
others on their full sets. A family that fits the number of hubs is settled by one
round. In a larger one, most texts soon are in one component, and only the others
still have to be hubs: no link between components is missed, and a group of copies is
never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.llm.components import connected_components
from lextally.llm.staging import free_name, stored
from lextally.llm.text import mix, shingle_sets
from lextally.sources.tables import read_table

# 32 bands of 6: two sets that share 85% agree on no band once in four million times.
_BANDS, _BAND = 32, 6
_BINS = _BANDS * _BAND
_BIN_LOWS = np.array([-(-(b << 64) // _BINS) for b in range(_BINS)], np.uint64)
_HUBS = 256
_SHARD_SHINGLES = 2_000_000


def similarity_sketch(items: np.ndarray) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit hashes. Two sets agree on a coordinate
    with a chance equal to their Jaccard similarity."""
    sketch, empty = np.zeros(_BINS, np.uint64), np.ones(_BINS, bool)
    for turn in range(2 * _BINS):
        hashes = mix(items, turn)
        if turn < _BINS:
            hashes.sort()
            first = np.searchsorted(hashes, _BIN_LOWS)
            filled = empty & (first < np.append(first[1:], len(hashes)))
            sketch[filled] = hashes[first[filled]]
            empty &= ~filled
        elif empty[turn - _BINS]:
            sketch[turn - _BINS] = hashes.min()
            empty[turn - _BINS] = False
        if not empty.any():
            break
    return sketch


def _sketcher(words: int):
    weights = mix(np.arange(_BAND, dtype=np.uint64)) | np.uint64(1)
    salts = mix(np.arange(_BANDS, dtype=np.uint64), 1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, others, bands = [], [], [], []
            for items in shingle_sets(batch["text"], words):
                sizes.append(len(items))
                sums.append(items.sum(dtype=np.uint64))
                others.append(mix(items, 99).sum(dtype=np.uint64))
                if len(items):
                    coordinates = similarity_sketch(items).reshape(_BANDS, _BAND)
                    bands.append(mix((coordinates * weights).sum(axis=1) + salts).view(np.int64))
            ends = np.cumsum([0] + [_BANDS * (n > 0) for n in sizes]).astype(np.int32)
            flat = np.concatenate(bands) if bands else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    batch["row"],
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, np.uint64).view(np.int64)),
                    pa.array(np.array(others, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                ],
                ["doc_id", "row", "n_shingles", "set_sum", "set_mix", "bands"],
            )

    return sketch


def _hub_links(ids: np.ndarray, is_hub: np.ndarray, texts: pa.Array, words: int, share: int) -> set[tuple[int, int]]:
    """Links that join each text to a hub like it, and hubs that share such a text."""
    sets = list(shingle_sets(texts, words))
    sizes = np.array([len(s) for s in sets])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(len(values), bool)
    owner = np.full(len(ids), -1)
    links = set()
    for hub in np.flatnonzero(is_hub):
        own = places[starts[hub] : starts[hub] + sizes[hub]]
        marked[own] = True
        common = np.add.reduceat(marked[places], starts, dtype=np.int64)
        marked[own] = False
        alike = np.flatnonzero(100 * common >= share * (sizes + sizes[hub] - common))
        met = np.unique(owner[alike])
        links.update((int(ids[hub]), int(ids[other])) for other in met[met >= 0])
        new = alike[owner[alike] < 0]
        owner[new] = hub
        links.update((int(ids[hub]), int(ids[other])) for other in new)
    return {(a, b) for a, b in links if a != b}


def _comparer(words: int, share: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def links() -> pa.RecordBatch:
            group = pa.concat_batches(waiting)
            ids, is_hub = group["rep"].to_numpy(), group["is_hub"].to_numpy(zero_copy_only=False)
            found = sorted(_hub_links(ids, is_hub, group["text"], words, share))
            return pa.RecordBatch.from_arrays(
                [pa.array([a for a, _ in found], pa.int64()), pa.array([b for _, b in found], pa.int64())], ["a", "b"]
            )

        last = None
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in ("family", "shard", "block")], axis=1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if waiting and tuple(keys[a]) != last:
                    yield links()
                    waiting.clear()
                last = tuple(keys[a])
                waiting.append(batch.slice(a, b - a))
        if waiting:
            yield links()

    return compare


def _links_to_hubs(members: DataFrame, hubs: DataFrame, words: int, share: int) -> DataFrame:
    """Links between ``hubs`` (``rep``) and the members of their families. A family's
    members are dealt to shards and its hubs to blocks, both of bounded size, and each
    shard meets each block by itself."""
    chosen = members.join(hubs, "rep", "left_semi")
    large = F.col("shards") > 1
    blocks = chosen.where(large).groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / _SHARD_SHINGLES).cast("int").alias("blocks")
    )
    blocks = stored(blocks, "near-dedup-blocks")

    def with_blocks(rows: DataFrame) -> DataFrame:
        return rows.where(~large).withColumn("blocks", F.lit(1)).unionByName(rows.where(large).join(blocks, "family"))

    columns = ["family", "shard", "block", "rep", "text"]
    met = with_blocks(members).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meeting = with_blocks(chosen).withColumns({
        "block": F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"),
        "shard": F.explode(F.sequence(F.lit(0), F.col("shards") - 1)),
    })
    rows = met.select(*columns, F.lit(False).alias("is_hub")).unionByName(
        meeting.select(*columns, F.lit(True).alias("is_hub"))
    )
    dealt = rows.repartition("family", "shard", "block").sortWithinPartitions("family", "shard", "block")
    return dealt.mapInArrow(_comparer(words, share), "a BIGINT, b BIGINT")


def _next_hubs(members: DataFrame, done: DataFrame, roots: DataFrame, limit: int) -> DataFrame:
    """Texts that may still have an unseen link: those not compared with all of their
    family yet, outside the component that most such texts are in."""
    left = members.select("family", "rep").join(done, "rep", "left_anti")
    left = left.join(roots, left["rep"] == roots["node"], "left").select(
        "family", "rep", F.coalesce("root", "rep").alias("root")
    )
    sizes = left.groupBy("family", "root").count()
    main = sizes.groupBy("family").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
    order = Window.partitionBy("family").orderBy(F.xxhash64("rep"), "rep")
    others = left.join(main, "family").where("root != main")
    return others.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= limit).select("rep")


def _row() -> Column:
    """A key for each row, also for those that share a ``doc_id`` or have none."""
    return F.xxhash64("doc_id", "text")


def near_duplicates(docs: DataFrame, words: int = 5, share: int = 80, hubs: int = _HUBS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over
    links) and ``kept`` for every row of ``docs`` (``doc_id``, ``text``; other columns are
    ignored). Texts are linked when their sets of ``words``-word shingles share ``share``
    percent of their union or more; ASCII case doesn't count.

    A text with fewer words is one shingle. A null text, or one without words, has an
    empty set and is linked with nothing. Repeated rows are copies and get the same
    component. Rows may share a ``doc_id`` or have none; a component of rows without any has
    no id either, and none of it is ``kept``. An empty table gives no rows."""
    rows = docs.select("doc_id", _row().alias("row"), "text")
    cards = rows.mapInArrow(
        _sketcher(words), "doc_id BIGINT, row BIGINT, n_shingles BIGINT, set_sum BIGINT, set_mix BIGINT, bands ARRAY<BIGINT>"
    )
    cards = stored(cards, "near-dedup-sketches")
    same_set = ["n_shingles", "set_sum", "set_mix"]
    sets = cards.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("row").alias("rep"), F.min("doc_id").alias("first_id"), F.first("bands").alias("bands")
    )
    sets = stored(sets, "near-dedup-sets")

    bands = sets.select("rep", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("rep").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    heads = stored(heads, "near-dedup-heads")
    candidates = bands.join(heads, "band").where("rep != head").select(F.col("rep").alias("a"), F.col("head").alias("b"))
    found = connected_components(candidates.distinct())
    found = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    found = found.join(sets.select(F.col("rep").alias("node"), "n_shingles"), "node")
    sizes = found.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / _SHARD_SHINGLES).cast("int").alias("shards"), F.count(F.lit(1)).alias("n_members")
    )
    sizes = stored(sizes, "near-dedup-families")
    families = found.join(sizes, "root").select(F.col("root").alias("family"), F.col("node").alias("rep"), "n_shingles", "shards", "n_members")
    members = families.join(rows.select(F.col("row").alias("rep"), "text"), "rep")
    members = members.withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int"))
    members = stored(members, "near-dedup-members")

    order = Window.partitionBy("family").orderBy(F.xxhash64("rep"), "rep")
    chosen = members.select("family", "rep").withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= hubs)
    chosen = stored(chosen.select("rep"), "near-dedup-hubs")
    links = stored(_links_to_hubs(members, chosen, words, share), "near-dedup-links")
    roots, done = connected_components(links), chosen
    while members.where(F.col("n_members") > hubs).limit(1).count():
        hubs *= 2
        chosen = stored(_next_hubs(members, done, roots, hubs), "near-dedup-hubs")
        if not chosen.limit(1).count():
            break
        links = links.unionByName(stored(_links_to_hubs(members, chosen, words, share), "near-dedup-links"))
        roots, done = connected_components(links), done.unionByName(chosen)

    linked = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    linked = linked.join(sets.select(F.col("rep").alias("node"), "first_id"), "node")
    lowest = stored(linked.groupBy("root").agg(F.min("first_id").alias("lowest_id")), "near-dedup-components")
    linked = linked.join(lowest, "root").select("node", "lowest_id")
    classes = sets.join(linked, sets["rep"] == linked["node"], "left").select(
        *same_set, F.coalesce("lowest_id", "first_id").alias("class")
    )
    component = F.coalesce("class", "doc_id")
    return cards.join(classes, same_set, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """One row of each component of near duplicates, with all columns of ``docs``. Rows
    without words have no near duplicates and stay, but a repeated row stays once."""
    row = free_name(docs, "row")
    found = near_duplicates(docs.select(_row().alias("doc_id"), "text"), words, share)
    dropped = found.where("NOT kept").select(F.col("doc_id").alias(row)).distinct()
    keyed = docs.withColumn(row, _row())
    return keyed.join(dropped, row, "left_anti").dropDuplicates([row]).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85% of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=3, share=85)
