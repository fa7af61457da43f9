"""Column expressions for tokenizing and cleaning text.

Everything here builds JVM-side Catalyst expressions, so tokenizing stays
inside whole-stage code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five characters that separate tokens: space, tab, line feed, carriage
# return and form feed. Vertical tab, no-break space, U+3000 and NUL are not
# delimiters and stay inside tokens. `\s` must not be used: it also matches
# the vertical tab.
DELIMITERS = " \t\n\r\f"

# A token is a maximal run of non-delimiter characters, so leading, trailing
# and repeated delimiters never produce an empty token.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens_of(text: str | Column) -> Column:
    """Array of the tokens of ``text``, untouched (case, punctuation and
    Unicode form are kept). A null text gives a null array, which explodes
    to no rows. Malformed UTF-8 bytes come out as U+FFFD, because the regex
    runs on the decoded string."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def repair_utf8(text: str | Column) -> Column:
    """Replace each maximal ill-formed UTF-8 subpart with one U+FFFD and keep
    every valid character, byte-order marks and NUL included."""
    return F.make_valid_utf8(_col(text))


def utf8_length(text: str | Column) -> Column:
    """Length of ``text`` in UTF-8 bytes (not characters)."""
    return F.octet_length(_col(text))


def key_of(line: str | Column, sep: str = "\t") -> Column:
    """Text of ``line`` before the first ``sep``; the whole line when it
    holds no ``sep``. Literal matching, no regex."""
    line = _col(line)
    pos = F.instr(line, sep)
    return F.when(pos > 0, line.substr(F.lit(1), pos - 1)).otherwise(line)


def value_of(line: str | Column, sep: str = "\t") -> Column:
    """Text of ``line`` after the first ``sep``, later separators kept; the
    empty string when the line holds no ``sep``."""
    line = _col(line)
    pos = F.instr(line, sep)
    rest = line.substr(pos + len(sep), F.length(line))
    return F.when(line.isNull(), F.lit(None)).when(pos > 0, rest).otherwise(F.lit(""))
