"""Token-id files: one array of ids, and Elias-Fano coded document boundaries.

Documents are written in ascending ``doc_id`` order, each file holding a range of
them. A file stores its ids end to end; where documents start, and which ids they
have, are rising sequences, coded in about two bits a document more than their
entropy. A small rank table lets a reader find any document without decoding all.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.llm.staging import stored
from lextally.llm.tokens import text_encoder, tokenizer_file
from lextally.session import new_work_dir
from lextally.sources.tables import read_table

_MAGIC = b"LXTOKEN1"
_FILE_TOKENS = 1 << 25
_RANK_BYTES = 64


class RisingSequence:
    """A sequence of integers that never falls, in Elias-Fano code.

    The low bits of each value are packed side by side. The high bits are a bit
    string in which the i-th set bit stands at position high(i) + i; the number of set
    bits before every 64th byte is kept, so one value needs only one such stretch."""

    _HEAD = struct.Struct("<qqBQ")

    def __init__(self, count: int, first: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.count, self.first, self.low_bits, self.low, self.high = count, first, low_bits, low, high
        ones = np.bitwise_count(high).astype(np.int64)
        self.ranks = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), _RANK_BYTES)))])

    @classmethod
    def encode(cls, values: np.ndarray) -> RisingSequence:
        first, count = int(values[0]), len(values)
        # Differences of 64-bit integers fit unsigned ones.
        rest = values.astype(np.uint64) - np.uint64(first % 2**64)
        low_bits = max(0, (int(rest[-1]) // count).bit_length() - 1)
        bits = (rest[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        at = (rest >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(at[-1]) // 8 + 1, np.uint8)
        np.bitwise_or.at(high, at // 8, (1 << (at % 8)).astype(np.uint8))
        return cls(count, first, low_bits, low, high)

    def select(self, i: int) -> int:
        """The i-th value."""
        stretch = int(np.searchsorted(self.ranks, i, "right")) - 1
        from_byte = stretch * _RANK_BYTES
        ones = np.flatnonzero(np.unpackbits(self.high[from_byte : from_byte + _RANK_BYTES], bitorder="little"))
        high = from_byte * 8 + int(ones[i - self.ranks[stretch]]) - i
        from_bit = i * self.low_bits
        bits = np.unpackbits(self.low[from_bit // 8 : (from_bit + self.low_bits) // 8 + 1], bitorder="little")
        bits = bits[from_bit % 8 : from_bit % 8 + self.low_bits]
        return self.first + (high << self.low_bits) + sum(1 << k for k in np.flatnonzero(bits).tolist())

    def all(self) -> np.ndarray:
        """Every value, as 64-bit integers."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count] - np.arange(self.count)
        bits = np.unpackbits(self.low, bitorder="little")[: self.count * self.low_bits]
        low = bits.reshape(self.count, self.low_bits).astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)
        rest = (high.astype(np.uint64) << np.uint64(self.low_bits)) + low.sum(axis=1, dtype=np.uint64)
        return (rest + np.uint64(self.first % 2**64)).astype(np.int64)

    def to_bytes(self) -> bytes:
        head = self._HEAD.pack(self.count, self.first, self.low_bits, len(self.high))
        return head + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, file) -> RisingSequence:
        count, first, low_bits, n_high = cls._HEAD.unpack(file.read(cls._HEAD.size))
        low = np.frombuffer(file.read((count * low_bits + 7) // 8), np.uint8)
        return cls(count, first, low_bits, low, np.frombuffer(file.read(n_high), np.uint8))


class TokenFile:
    """Reads one token file; ids of a document are fetched when asked for."""

    def __init__(self, file):
        self._file = file
        if file.read(len(_MAGIC)) != _MAGIC:
            raise ValueError("not a token file")
        (width,) = file.read(1)
        self._type = np.dtype(f"<u{width}")
        self.doc_ids = RisingSequence.read(file)
        self.bounds = RisingSequence.read(file)
        self._ids_at = file.tell()

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids from offset ``first`` up to ``last``."""
        self._file.seek(self._ids_at + first * self._type.itemsize)
        return np.frombuffer(self._file.read((last - first) * self._type.itemsize), self._type)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document of the file."""
        return self.ids(self.bounds.select(i), self.bounds.select(i + 1))


def write_token_file(file, doc_ids: list[int], lengths: list[int], ids: list[bytes], width: int) -> None:
    bounds = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64))])
    file.write(_MAGIC + bytes([width]))
    file.write(RisingSequence.encode(np.array(doc_ids, np.int64)).to_bytes())
    file.write(RisingSequence.encode(bounds).to_bytes())
    for part in ids:
        file.write(part)


_MANIFEST = "path STRING, first_id BIGINT, n_docs BIGINT, n_tokens BIGINT"


def _writer(folder: str, tokenizer_path: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        encoder = text_encoder(tokenizer_path)
        width = 2 if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        doc_ids, lengths, parts, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            # A repeated attempt of a task writes other names; the manifest lists
            # only those of the attempt that counts.
            path = f"{root}/{uuid.uuid4().hex}.ids"
            with fs.open_output_stream(path, compression=None) as file:
                write_token_file(file, doc_ids, lengths, parts, width)
            row = [[path], [doc_ids[0]], [len(doc_ids)], [size]]
            return pa.RecordBatch.from_arrays(list(map(pa.array, row)), [c.split()[0] for c in _MANIFEST.split(", ")])

        fs.create_dir(root, recursive=True)
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                part = np.append(np.frombuffer(ids, np.uint32), np.uint32(end_id)).astype(f"<u{width}")
                doc_ids.append(doc_id)
                lengths.append(len(part))
                parts.append(part.tobytes())
                size += len(part)
                if size >= _FILE_TOKENS:
                    yield flush()
                    doc_ids, lengths, parts, size = [], [], [], 0
        if doc_ids:
            yield flush()

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Write the ids of all whole texts of ``docs`` (``doc_id``, ``text``; other columns
    are ignored) to files in ``folder``, each document followed by ``end_id``.

    Returns the stored manifest: one row per file with its first document, its size and
    ``start``, the number of ids in all files before it. A null text is the end id
    alone. Repeated rows are written as often as they occur. A row without ``doc_id``
    has no place in the order and is left out. An empty table gives no files."""
    ordered = docs.select("doc_id", "text").where("doc_id IS NOT NULL").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id")
    written = stored(ordered.mapInArrow(_writer(folder, tokenizer_path, end_id), _MANIFEST), "token-files")
    # One row per file. Files that share a first id hold copies of one document at the border.
    earlier = Window.orderBy("first_id", "n_docs", "path").rowsBetween(Window.unboundedPreceding, 0)
    return written.withColumn("start", F.sum("n_tokens").over(earlier) - F.col("n_tokens")).withColumn(
        "place", F.row_number().over(Window.orderBy("first_id", "n_docs", "path")) - 1
    )


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                with fs.open_input_file(path) as file:
                    tokens = TokenFile(file)
                    bounds = tokens.bounds.all()
                    sums = []
                    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                        sums.append(zlib.crc32(tokens.ids(a, b).astype("<u4").tobytes()))
                    columns = [tokens.doc_ids.all(), start + bounds[:-1], np.diff(bounds), np.array(sums, np.int64)]
                    yield pa.RecordBatch.from_arrays(
                        list(map(pa.array, columns)), ["doc_id", "start", "n_tokens", "ids_crc32"]
                    )

    return read


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` of every document, from the files that ``manifest`` lists."""
    files = max(1, manifest.count())
    each = manifest.select("path", "start", "place").repartitionById(files, F.col("place").cast("int"))
    return each.mapInArrow(_reader(folder), "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as token files and read back."""
    folder = new_work_dir(spark, "token-ids")
    docs = read_table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, folder, tokenizer_file()), folder)
