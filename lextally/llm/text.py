"""Words and word shingles of whole texts, computed on Arrow buffers.

A word is a maximal run of bytes other than space, tab, LF, VT, FF and CR. The
functions work on the UTF-8 bytes of many texts at once, so no Python object is
made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

BLANK = " \t\n\x0b\x0c\r"

_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANK.encode())] = True

# A random 64-bit value for each byte, upper-case letters as lower-case ones.
_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK_BYTES = 1 << 21


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each value, another one for each salt."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and each text's offset plus the end.
    A null counts as empty."""
    texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = _BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts holding about ``size`` bytes each, one text at least."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start, and the blank flag of each byte."""
    blank = _IS_BLANK[data]
    start = ~blank
    start[1:] &= blank[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[first] = ~blank[first]
    return np.flatnonzero(start), blank


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """The number of words in each text; null: 0."""
    data, offsets = utf8(texts)
    return pa.array(np.diff(np.searchsorted(_word_starts(data, offsets)[0], offsets)))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, ASCII letters in either case alike, and the
    index of each text's first word plus the number of all words."""
    hashes, _, _, bounds = word_spans(data, offsets)
    return hashes, bounds


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`word_hashes` with the start and the end of each word in between."""
    start, blank = _word_starts(data, offsets)
    # A word ends at the next blank byte or at the end of its text.
    blanks = np.append(np.flatnonzero(blank), len(data))
    word_end = blanks[np.searchsorted(blanks, start)]
    word_end = np.minimum(word_end, offsets[np.searchsorted(offsets, start, "right")])
    # Polynomial hashes of all prefixes give those of all words by subtraction.
    power = np.full(len(data) + 1, _BASE, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:-1], out=prefix[1:])
    inverse = np.full(len(data) + 1, _BASE_INVERSE, np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    found = (prefix[word_end] - prefix[start]) * inverse[start]
    return mix(found + (word_end - start).astype(np.uint64)), start, word_end, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words. A
    text of fewer words is one shingle, one without words an empty set."""
    data, offsets = utf8(texts)
    for first, last in blocks(offsets):
        at = offsets[first : last + 1]
        hashes, bounds = word_hashes(data[at[0] : at[-1]], at - at[0])
        run = hashes
        for k in range(1, words):
            run = mix(run[:-1], k) + hashes[k:] if len(run) > 1 else run[:0]
        run = mix(run)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= words:
                yield np.unique(run[a : b - words + 1])
            elif b > a:
                order = np.arange(1, 2 * (b - a), 2, np.uint64)
                yield mix((hashes[a:b] * order).sum(keepdims=True), words)
            else:
                yield hashes[:0]
