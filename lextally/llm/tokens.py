"""Token ids of whole texts with a public tokenizer file.

A byte-level BPE splits a text into words before it merges anything, so a
text's ids are the ids of its words put end to end. Words recur, texts don't:
words are found and counted off on Arrow buffers, each distinct one is encoded
once, and a worker process remembers the ids of a bounded number of them. Texts
that hold one of the tokenizer's added tokens are encoded as a whole, since such a
token can stand anywhere, also across words.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lextally.llm.text import blocks, utf8

# What single bytes tell: ASCII white space, other ASCII, ASCII letters, and bytes that
# start a character which is no white space (those of 0xC2 and 0xE1 to 0xE3 may be).
_BLANK, _MARK, _LETTER, _SOLID = 1, 2, 4, 8
_KIND = np.zeros(256, np.uint8)
_KIND[:128] = _MARK | _SOLID
_KIND[[*b"\t\n\v\f\r "]] = _BLANK
_KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = _LETTER | _SOLID
_KIND[[*range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = _SOLID

# Bounds of what a process remembers: words of each of two generations, and their bytes.
_CACHED_WORDS = 300_000
_CACHED_BYTES = 64

# Texts are encoded in blocks of about this many bytes.
_BLOCK_BYTES = 1 << 23


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """The path of a tokenizer file in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _word_starts(data: np.ndarray, texts: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the words of the texts that start at ``texts`` begin; those at ``whole`` are
    one word. No token of a byte-level BPE crosses these borders, and no word's ids
    depend on what stands beyond them."""
    kind = _KIND[data]
    kind[texts] &= ~np.uint8(_SOLID)  # white space that ends a text stays together
    before, here = kind[:-1], kind[1:]
    start = np.zeros(len(data), bool)
    # The last white space in front of a word; a blank belongs to the word, others don't.
    last = (before & _BLANK).astype(bool) & (here & _SOLID).astype(bool)
    start[:-1] = last
    start[1:] |= last & (data[:-1] != ord(" "))
    # White space after a mark or a letter, and a mark after a letter.
    start[1:] |= (here & _BLANK).astype(bool) & (before & (_MARK | _LETTER)).astype(bool)
    mark = (here & _MARK).astype(bool)
    start[1:] |= mark & (before & _LETTER).astype(bool)
    # The same after Latin letters of two bytes: U+00C0 to U+027F but for two signs.
    at = np.flatnonzero(mark[1:] & (data[1:-1] >= 0x80)) + 2
    lead, tail = data[at - 2], data[at - 1]
    start[at[(lead >= 0xC3) & (lead <= 0xC9) & ~((lead == 0xC3) & ((tail == 0x97) | (tail == 0xB7)))]] = True
    for i in whole.tolist():
        start[texts[i] : texts[i + 1] if i + 1 < len(texts) else None] = False
    start[texts] = True
    return np.flatnonzero(start)


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids in the machine's byte order."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already fills the cores
        self._tokenizer = Tokenizer.from_file(path)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._known: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each of these distinct words."""
        known, older = self._known, self._older
        ids = list(map(known.get, words))
        unseen = [i for i, found in enumerate(ids) if found is None]
        new = []
        for i in unseen:
            ids[i] = older.get(words[i])
            if ids[i] is None:
                new.append(i)
        encoded = self._tokenizer.encode_batch_fast([words[i].decode() for i in new], add_special_tokens=False)
        for i, e in zip(new, encoded):
            ids[i] = array("I", e.ids).tobytes()
        known.update((words[i], ids[i]) for i in unseen if len(words[i]) <= _CACHED_BYTES)
        if len(known) > _CACHED_WORDS:
            self._known, self._older = {}, known
        return ids

    def _encode_block(self, data: np.ndarray, at: np.ndarray, added: np.ndarray) -> Iterator[bytes]:
        """The ids of the texts between the offsets ``at``; ``added`` tells which hold added tokens."""
        filled = at[:-1] < at[1:]
        starts = _word_starts(data, at[:-1][filled], np.flatnonzero(added[filled]))
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
        _, ends, distinct = words.dictionary.buffers()
        ends, distinct = np.frombuffer(ends, np.int32)[: len(words.dictionary) + 1].tolist(), distinct.to_pybytes()
        ids = self._word_ids([distinct[a:b] for a, b in zip(ends, ends[1:])])
        bounds = np.cumsum([0, *map(len, ids)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        found = lists.take(words.indices)
        cuts = 4 * found.offsets.to_numpy().astype(np.int64)[np.searchsorted(starts, at)]
        found = found.values.to_numpy().tobytes()
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield found[a:b]

    def encode(self, texts: pa.Array | Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each whole text, in order; a null counts as empty."""
        if not isinstance(texts, pa.Array):
            texts = pa.array(texts, pa.large_string())
        data, offsets = utf8(texts)
        added = np.zeros(len(texts), bool)
        for token in self._added:
            added |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        for a, b in blocks(offsets, _BLOCK_BYTES):
            if offsets[a] == offsets[b]:
                yield from [b""] * (b - a)
            else:
                yield from self._encode_block(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], added[a:b])


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """This process's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path)
