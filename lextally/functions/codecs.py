"""Decompressing stored file bytes by file-name suffix.

Spark's file readers pick a Hadoop codec from the suffix when they read a
folder. When files arrive as rows (a binary ``content`` column next to its
``path``), this vectorized UDF applies the same rule: ``.gz`` gzip,
``.bz2`` bzip2, ``.deflate`` zlib-wrapped deflate (RFC 1950), anything else
as stored. It runs on Arrow batches inside the tasks that hold the rows;
each call handles one file's bytes with the standard-library codec. The
bytes of plain files never leave the JVM.
"""

from __future__ import annotations

import bz2
import gzip
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# File-name suffixes and the codec each one names.
CODEC_SUFFIXES = {".gz": "gzip", ".bz2": "bzip2", ".deflate": "deflate"}


def decompress_bytes(path: str, data: bytes) -> bytes:
    """Bytes of one file after decompression by the suffix of ``path``."""
    if data is None:
        return None
    if path.endswith(".gz"):
        return gzip.decompress(data) if data else b""
    if path.endswith(".bz2"):
        return bz2.decompress(data) if data else b""
    if path.endswith(".deflate"):
        return zlib.decompress(data) if data else b""
    return bytes(data)


@F.pandas_udf(BinaryType())
def _decompress_udf(paths: pd.Series, contents: pd.Series) -> pd.Series:
    return pd.Series(
        [decompress_bytes(p, c) for p, c in zip(paths, contents)], index=paths.index, dtype=object
    )


def decompressed(path: str | Column, content: str | Column) -> Column:
    """Binary column: ``content`` decompressed according to ``path``."""
    path = F.col(path) if isinstance(path, str) else path
    content = F.col(content) if isinstance(content, str) else content
    packed = F.lit(False)
    for suffix in CODEC_SUFFIXES:
        packed = packed | path.endswith(suffix)
    return F.when(packed, _decompress_udf(path, F.when(packed, content))).otherwise(content)
