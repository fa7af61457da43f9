"""Removing passages that occur more than once anywhere in a corpus.

A passage is any string of ``length`` bytes. Comparing all of them would take a row per
byte, so each is looked up by an anchor: of the 64-byte strings inside it, the one with
the smallest hash. Equal passages have equal anchors at equal places, and neighbouring
passages mostly share theirs, so the corpus shrinks to one row per anchor.

Anchors that occur once settle their passages. If all that an anchor stands for, the
region, occurs again as a whole, its passages all repeat. Only where regions around
equal anchors differ are their texts fetched and compared passage by passage: within
one task for most anchors, as rows that Spark counts for the very frequent ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.functions.text import repair_utf8
from lextally.llm.staging import stored
from lextally.llm.text import blocks, mix, utf8
from lextally.sources.tables import read_table

PASSAGE_BYTES = 400

_ANCHOR_BYTES = 64
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)
_LOW = np.uint64(0xFFFFFFFF)
_GROUP_REGIONS = 20_000
_CHUNK_REGIONS = 4_000
_LISTED_REGIONS = 500


def _string_hashes(data: np.ndarray, size: int, known: np.ndarray | None = None, width: int = 1) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on, made from hashes of shorter
    strings: two halves, or two that overlap. ``known`` holds those of ``width`` bytes."""
    hashes = _BYTE[data] if known is None else known
    while width < size:
        step = min(width, size - width)
        if len(hashes) <= step:
            return hashes[:0]
        hashes = hashes[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        width += step
    return hashes


def _sliding_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbouring values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    table = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


_ENTRY = "doc_id BIGINT, version BIGINT, key BIGINT, region BIGINT, anchor BIGINT, first BIGINT, last BIGINT"


def _anchor_finder(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch["text"])
            for a, b in blocks(offsets):
                at = offsets[a : b + 1] - offsets[a]
                part = data[offsets[a] : offsets[b]]
                if len(part) < length:
                    continue
                short = _string_hashes(part, _ANCHOR_BYTES)
                whole = mix(_string_hashes(part, length, short, _ANCHOR_BYTES))
                # Hash above, position below: the lowest is the leftmost smallest.
                ranked = (mix(short) & ~_LOW) | np.arange(len(short), dtype=np.uint64)
                anchor = (_sliding_lowest(ranked, length - _ANCHOR_BYTES + 1) & _LOW).astype(np.int64)
                start = np.arange(len(anchor))
                owner = np.searchsorted(at, start, "right") - 1
                inside = start + length <= at[owner + 1]
                start, anchor, owner = start[inside], anchor[inside], owner[inside]
                new = np.ones(len(start), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(start)) - 1
                if not len(first):
                    continue
                anchor, owner, lo, hi = anchor[first], owner[first], start[first], start[last]
                shape = ((anchor - lo) * (1 << 20) + hi - lo).astype(np.uint64)
                region = mix(whole[lo] + mix(whole[hi], 1) + mix(shape, 2))
                base = at[owner]
                rows = pa.array(owner + a)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["version"].take(rows)]
                    + [pa.array(x.astype(np.int64)) for x in (short[anchor].view(np.int64), region.view(np.int64))]
                    + [pa.array(x - base) for x in (anchor, lo, hi)],
                    [c.split()[0] for c in _ENTRY.split(", ")],
                )

    return find


_REGION = (
    "doc_id BIGINT, version BIGINT, key BIGINT, anchor BIGINT, first BIGINT, alone BOOLEAN, body BINARY"
)


def _region_cutter(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch["text"][i].as_py().encode()
                wanted = batch["regions"][i].as_py()
                n = len(wanted)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch[c][i].as_py()] * n, pa.int64()) for c in ("doc_id", "version")]
                    + [pa.array([r[c] for r in wanted], pa.int64()) for c in ("key", "anchor", "first")]
                    + [
                        pa.array([r["alone"] for r in wanted], pa.bool_()),
                        pa.array([text[r["first"] : r["last"] + length] for r in wanted], pa.binary()),
                    ],
                    [c.split()[0] for c in _REGION.split(", ")],
                )

    return cut


def _passages_in(regions: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every passage of ``regions``, its region and where its text has it."""
    bodies = regions["body"]
    at = np.frombuffer(bodies.buffers()[1], np.int32)[bodies.offset : bodies.offset + len(bodies) + 1].astype(np.int64)
    hashes = mix(_string_hashes(np.frombuffer(bodies.buffers()[2], np.uint8)[at[0] : at[-1]], length))
    at = at - at[0]
    start = np.arange(len(hashes))
    owner = np.searchsorted(at, start, "right") - 1
    use = start + length <= at[owner + 1]
    hashes, owner, start = hashes[use], owner[use], start[use]
    return hashes, owner, start - at[owner] + regions["first"].to_numpy()[owner]


_PASSAGE = "doc_id BIGINT, version BIGINT, key BIGINT, shift BIGINT, passage BIGINT, start BIGINT, alone BOOLEAN"


def _passage_lister(length: int):
    def list_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _LISTED_REGIONS):
                regions = batch.slice(first, _LISTED_REGIONS)
                hashes, owner, place = _passages_in(regions, length)
                shift = regions["anchor"].to_numpy()[owner] - place
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [regions[c].take(rows) for c in ("doc_id", "version", "key")]
                    + [pa.array(x) for x in (shift, hashes.view(np.int64), place)]
                    + [regions["alone"].take(rows)],
                    [c.split()[0] for c in _PASSAGE.split(", ")],
                )

    return list_passages


def _repeats_in(regions: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Byte ranges of passages that occur in more than one of ``regions``."""
    hashes, owner, place = _passages_in(regions, length)
    _, which, count = np.unique(hashes, return_inverse=True, return_counts=True)
    again = (count[which] > 1) & regions["alone"].to_numpy(zero_copy_only=False)[owner]
    owner, place = owner[again], place[again]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + length)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(owner))[: len(begin)] - 1
    rows = pa.array(owner[begin])
    return pa.RecordBatch.from_arrays(
        [regions["doc_id"].take(rows), regions["version"].take(rows), pa.array(place[begin]), pa.array(place[end] + length)],
        ["doc_id", "version", "start", "end"],
    )


def _region_comparer(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by key; a chunk holds whole groups of equal keys."""
        waiting, n = [], 0
        for batch in batches:
            keys = batch["key"].to_numpy()
            changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
            if waiting and keys[0] != waiting[-1]["key"][-1].as_py():
                changes = np.concatenate([[0], changes])
            done = 0
            for cut in changes.tolist():
                if n + cut - done >= _CHUNK_REGIONS:
                    waiting.append(batch.slice(done, cut - done))
                    yield _repeats_in(pa.concat_batches(waiting), length)
                    waiting, n, done = [], 0, cut
            if done < batch.num_rows:
                waiting.append(batch.slice(done))
                n += batch.num_rows - done
        if waiting:
            yield _repeats_in(pa.concat_batches(waiting), length)

    return compare


def _recurring_passages(passages: DataFrame, length: int) -> DataFrame:
    """Byte ranges of passages that occur in more than one region. Equal passages have
    equal anchors at equal distances (``shift``)."""
    same = ["key", "shift", "passage"]
    again = stored(passages.groupBy(*same).count().where("count > 1").select(*same), "passages-again")
    found = passages.where("alone").join(again, same, "left_semi")
    # Neighbouring starts less their rank are equal: one range for each run of them.
    rank = F.row_number().over(Window.partitionBy("doc_id", "version").orderBy("start"))
    return found.withColumn("run", F.col("start") - rank).groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"), (F.max("start") + length).alias("end")
    ).drop("run")


def repeated_ranges(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, ``version``, ``start`` and ``end`` (bytes): ranges that cover exactly
    the passages of ``docs`` (``doc_id``, ``version``, ``text``) that occur more than once.
    Ranges may overlap."""
    entries = stored(docs.mapInArrow(_anchor_finder(length), _ENTRY), "passages-anchors")
    twice = stored(entries.groupBy("key").count().where("count > 1").select("key"), "passages-keys")
    entries = stored(entries.join(twice, "key", "left_semi"), "passages-recurring")
    sample = [F.first(c).alias(c) for c in ("doc_id", "version", "anchor", "first", "last")]
    regions = stored(
        entries.groupBy("key", "region").agg(F.count(F.lit(1)).alias("n"), *sample), "passages-regions"
    )
    whole = entries.join(regions.where("n > 1").select("key", "region"), ["key", "region"], "left_semi").select(
        "doc_id", "version", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    )

    groups = regions.groupBy("key").agg(F.count(F.lit(1)).alias("n_regions")).where("n_regions > 1")
    groups = stored(groups, "passages-groups")
    crowded = F.col("n_regions") > _GROUP_REGIONS

    def bodies(of: DataFrame) -> DataFrame:
        wanted = regions.join(of, "key").select(
            "doc_id", "version", F.struct("key", "anchor", "first", "last", (F.col("n") == 1).alias("alone")).alias("r")
        )
        wanted = wanted.groupBy("doc_id", "version").agg(F.collect_list("r").alias("regions"))
        return docs.join(wanted, ["doc_id", "version"]).mapInArrow(_region_cutter(length), _REGION)

    dealt = bodies(groups.where(~crowded)).repartition("key").sortWithinPartitions("key")
    parts = dealt.mapInArrow(_region_comparer(length), "doc_id BIGINT, version BIGINT, start BIGINT, end BIGINT")
    if groups.where(crowded).limit(1).count():
        passages = bodies(groups.where(crowded)).mapInArrow(_passage_lister(length), _PASSAGE)
        parts = parts.unionByName(_recurring_passages(passages, length))
    return whole.unionByName(parts)


def _remover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(batch["doc_id"].to_pylist(), batch["text"], batch["ranges"]):
            body, kept, removed, spans, at = text.as_py().encode(), [], 0, 0, 0
            end = -1
            for r in sorted((r["start"], r["end"]) for r in ranges.as_py() or ()):
                if r[0] > end:
                    spans += 1
                    kept.append(body[at : r[0]])
                    end = at = r[0]
                removed += max(0, r[1] - end)
                end = at = max(end, r[1])
            kept.append(body[at:])
            rows.append((doc_id, len(body), removed, spans, b"".join(kept)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], pa.binary() if i == 4 else pa.int64()) for i in range(5)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept`` (the remaining bytes) for every row of ``docs`` (``doc_id``, ``text``; other
    columns are ignored).

    Every byte inside a string of ``length`` bytes that also starts elsewhere, in the same
    text or another one, is removed; all occurrences go. A null text counts as empty, and
    texts shorter than ``length`` stay whole. Repeated rows are copies of each other and
    lose all such strings. Rows may share a ``doc_id`` or have none. An empty table gives no
    rows."""
    text = F.coalesce("text", F.lit(""))
    row, version = F.xxhash64("doc_id", text), F.xxhash64(text)
    docs = docs.select("doc_id", row.alias("row"), version.alias("version"), text.alias("text"))
    ranges = repeated_ranges(docs.select(F.col("row").alias("doc_id"), "version", "text"), length)
    ranges = ranges.groupBy(F.col("doc_id").alias("row"), "version").agg(
        F.collect_list(F.struct("start", "end")).alias("ranges")
    )
    joined = docs.join(ranges, ["row", "version"], "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_remover, "doc_id BIGINT, n_bytes BIGINT, n_removed BIGINT, n_spans BIGINT, kept BINARY")


def document_remainders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated passages of 400 bytes. In ``text``,
    characters that a passage cuts through are replacement characters."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        repair_utf8(F.col("kept").cast("string")).alias("text"),
    )
