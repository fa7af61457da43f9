"""The byte hash that places a word in one of N export shards.

The hash is the Java-style string hash over the word's UTF-8 bytes:
``h`` starts at 1 and becomes ``31 * h + b`` for each byte ``b`` read as a
signed value (-128 to 127), wrapping in 32-bit two's complement. The shard
is ``(h AND 0x7fffffff) mod N``. Example for N = 4: ``blue`` 3, ``fish`` 1,
``one`` 1, ``red`` 0, and the empty word 1.

Spark runs with ANSI arithmetic, where overflow raises, so the fold keeps
``h`` reduced modulo 2**31 in BIGINT at every step. Reducing modulo 2**31
commutes with the 32-bit wrap and with the final mask, so the result is the
same as the wrapping hash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MODULUS = 2**31


def shard_of(word: str | Column, n_shards: int) -> Column:
    """INT shard number in ``[0, n_shards)`` for ``word``; null for a null
    word."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    word = F.col(word) if isinstance(word, str) else word
    byte_values = F.transform(
        F.regexp_extract_all(F.hex(F.encode(word, "UTF-8")), F.lit(".."), 0),
        lambda x: F.conv(x, 16, 10).cast("int"),
    )
    folded = F.aggregate(
        byte_values,
        F.lit(1).cast("bigint"),
        lambda h, b: F.pmod(
            h * 31 + F.when(b > 127, b - 256).otherwise(b), F.lit(_MODULUS).cast("bigint")
        ),
    )
    return F.when(word.isNull(), F.lit(None)).otherwise(
        F.pmod(folded, F.lit(n_shards).cast("bigint")).cast("int")
    )
