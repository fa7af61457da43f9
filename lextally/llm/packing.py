"""Packing documents into training sequences by hierarchical best fit.

Each task packs its own documents first, best fit with the longest ones first.
Sequences that are nearly full are done. The others travel on as items: they are
dealt to ever fewer tasks and packed again, up to as few as can hold them. A
sequence holds at most as many pieces as tokens, so every row stays small.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.llm.staging import stored
from lextally.llm.tokens import text_encoder, tokenizer_file
from lextally.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2

_FULL_SHARE = 0.995
_BLOCK_ITEMS = 100_000
_BIN = (
    "fill INT, pieces ARRAY<STRUCT<doc_id: BIGINT, piece: INT, start: BIGINT, length: BIGINT, "
    "ids_crc32: BIGINT, offset: BIGINT>>"
)
_PIECE = pa.struct([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
    ("length", pa.int64()), ("ids_crc32", pa.int64()), ("offset", pa.int64()),
])


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of the items in each bin: longest items first, each into the fullest
    bin that still has room for it."""
    by_room: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a bin has room for exactly r more
    bins = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            found = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, found = capacity, []
            bins.append(found)
        found.append(item)
        by_room[room - length].append(found)
        rooms |= 1 << (room - length)
    return bins


def _merged(items: pa.RecordBatch, capacity: int) -> pa.RecordBatch:
    """Items (bins of one or more pieces) packed into fewer bins."""
    fills = items["fill"].to_numpy().astype(np.int64)
    bins = best_fit(fills, capacity)
    order = np.array([i for b in bins for i in b], np.int64)
    per_bin = np.array([len(b) for b in bins])
    first = np.cumsum(per_bin) - per_bin
    before = np.cumsum(fills[order]) - fills[order]
    shift = before - np.repeat(before[first], per_bin)

    lists = items["pieces"]
    sizes = pc.list_value_length(lists).to_numpy().astype(np.int64)[order]
    starts = (lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py())[:-1][order]
    taken = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    pieces = lists.flatten().take(pa.array(taken))
    columns = [pieces.field(f.name) for f in _PIECE]
    columns[-1] = pa.array(columns[-1].to_numpy() + np.repeat(shift, sizes))
    ends = np.concatenate([[0], np.cumsum(np.add.reduceat(sizes, first))])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.add.reduceat(fills[order], first).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_PIECE))),
        ],
        ["fill", "pieces"],
    )


def _packer(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += batch.num_rows
            if n >= _BLOCK_ITEMS:
                yield _merged(pa.concat_batches(waiting), capacity)
                waiting, n = [], 0
        if n:
            yield _merged(pa.concat_batches(waiting), capacity)

    return pack


def _splitter(path: str, capacity: int, end_id: int):
    """Texts to single-piece items of at most ``capacity`` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(memoryview(ids)[4 * a : 4 * b]), 0))
            if rows:
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE)]
                pieces = pa.StructArray.from_arrays(columns, fields=list(_PIECE))
                each = pa.array(np.arange(len(rows) + 1, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [columns[3].cast(pa.int32()), pa.ListArray.from_arrays(each, pieces)], ["fill", "pieces"]
                )

    return split


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Where every document goes: ``doc_id``, ``piece`` (INT), ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and ``sequence_length`` for each piece of
    each row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    A document is its text's ids and ``end_id``. Only one longer than ``capacity`` is
    cut, into pieces of that length after a first one that may be shorter. A null or
    empty text is the end id alone. Repeated rows are packed as separate documents. An
    empty table gives no rows."""
    split, pack = _splitter(tokenizer_path, capacity, end_id), _packer(capacity)

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack(split(batches))

    full = F.col("fill") >= int(_FULL_SHARE * capacity)
    bins = stored(docs.select("doc_id", "text").mapInArrow(first_round, _BIN), "packing")
    done, left = bins.where(full), bins.where(~full)
    count, tasks = left.count(), left.rdd.getNumPartitions()
    while tasks > 1 and count > 1:
        above, tasks = tasks, max(-(-tasks // 8), -(-count // _BLOCK_ITEMS))
        first_piece = F.col("pieces")[0]
        dealt = left.repartition(tasks, F.xxhash64(first_piece["doc_id"], first_piece["piece"]))
        bins = stored(dealt.mapInArrow(pack, _BIN), "packing")
        done, left = done.unionByName(bins.where(full)), bins.where(~full)
        before, count = count, left.count()
        # Fewer tasks can't hold what is left, and packing it again gains nothing.
        if tasks >= above and count > 0.98 * before:
            break
    packed = done.unionByName(left).withColumn("sequence_id", F.monotonically_increasing_id())
    return packed.select("fill", "sequence_id", F.inline("pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset",
        F.col("fill").cast("bigint").alias("sequence_length"),
    )


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
