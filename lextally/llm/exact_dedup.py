"""Exact duplicates by progressive refinement.

Texts are equal when they are identical after their blanks (space, tab, LF, VT,
FF, CR) are deleted. Equal texts have equal lengths, so a length that occurs once
settles its document; of the rest, a start that occurs once does. Only documents
whose length and start both recur are read whole and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.llm.staging import free_name, stored
from lextally.sources.tables import read_table

_BLANK = " \t\n\x0b\f\r"
_START_CHARS = 64


def without_blanks(text: str = "text") -> Column:
    """The text with every blank deleted; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _BLANK, "")


def _recurring(cards: DataFrame, keys: list[str]) -> DataFrame:
    return cards.groupBy(*keys).count().where("count > 1").select(*keys)


_SUSPECT = ["length", "start"]


def _with_start(docs: DataFrame, length: str = "length", start: str = "start") -> DataFrame:
    """``docs`` with the length of each text without blanks and a hash of its start."""
    body = without_blanks()
    return docs.withColumns({length: F.char_length(body), start: F.xxhash64(F.substring(body, 1, _START_CHARS))})


def _suspects(cards: DataFrame) -> DataFrame:
    """The pairs of length and start that recur. They are counted together: the rows of one
    frequent length then never meet in one task, and a length that occurs once drops out
    all the same."""
    return stored(_recurring(cards, _SUSPECT), "exact-dedup-suspects")


def _row() -> Column:
    """What tells a row of ``doc_id`` and ``text`` from others, also from those that have
    the same ``doc_id`` or none. Structs are equal if nulls stand at the same places."""
    text = F.coalesce("text", F.lit(""))
    return F.struct("doc_id", F.xxhash64(text).alias("text"), F.char_length(text).alias("chars"))


def _copies(survivors: DataFrame) -> DataFrame:
    """``row``, the ``best`` row of its group, ``group_size`` and ``text_sha256`` for every
    row whose length and start recur. Only these texts are hashed whole."""
    hashed = stored(
        survivors.select(_row().alias("row"), F.sha2(without_blanks(), 256).alias("text_sha256")), "exact-dedup-hashes"
    )
    order = F.struct(F.isnull("row.doc_id"), -F.col("row.chars"), "row.doc_id", "row.text")
    groups = hashed.groupBy("text_sha256").agg(
        F.count(F.lit(1)).alias("group_size"), F.min_by("row", order).alias("best")
    )
    return hashed.join(stored(groups, "exact-dedup-groups"), "text_sha256")


_MEMBER = ["row.doc_id", "best.doc_id AS keep_id", "group_size", "row = best AS kept"]
_SINGLE = ["doc_id", "doc_id AS keep_id", "1L AS group_size", "true AS kept"]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size`` (BIGINT) and ``kept`` for every row
    of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Of equal texts, the row with the most characters in its original text stays,
    then the smallest ``doc_id``; one without ``doc_id`` only if no copy has any. Null
    and empty texts are equal to each other and to texts of blanks only. A repeated row
    counts as a copy of itself; both are ``kept``, as nothing tells them apart. Rows that
    share a ``doc_id`` but not their text are different rows. An empty table gives no rows."""
    keyed = _with_start(docs.select("doc_id", "text"))
    cards = stored(keyed.drop("text"), "exact-dedup-cards")
    suspects = _suspects(cards)
    members = _copies(keyed.join(suspects, _SUSPECT, "left_semi")).selectExpr(*_MEMBER)
    return members.unionByName(cards.join(suspects, _SUSPECT, "left_anti").selectExpr(*_SINGLE))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns of ``docs``."""
    length, start, row = (free_name(docs, name) for name in ("length", "start", "row"))
    suspects = _suspects(_with_start(docs.select("text")).drop("text"))
    suspects = suspects.toDF(length, start)
    keyed = _with_start(docs, length, start)
    survivors = keyed.join(suspects, [length, start], "left_semi")
    best = _copies(survivors.select("doc_id", "text")).where("row = best").select(F.col("row").alias(row)).distinct()
    kept = survivors.withColumn(row, _row()).join(best, row, "left_semi").dropDuplicates([row])
    singles = keyed.join(suspects, [length, start], "left_anti")
    return kept.select(*docs.columns).unionByName(singles.select(*docs.columns))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The duplicate group of every document, with the SHA-256 of its text without
    blanks (``text_sha256``)."""
    return copies_with_digests(read_table(spark, tables_dir, "documents"))


def copies_with_digests(docs: DataFrame) -> DataFrame:
    """:func:`exact_duplicates` with ``text_sha256``, the SHA-256 of each text without
    blanks. Texts without copies are hashed for that column alone."""
    keyed = _with_start(docs.select("doc_id", "text"))
    suspects = _suspects(keyed.drop("text"))
    members = _copies(keyed.join(suspects, _SUSPECT, "left_semi")).selectExpr(*_MEMBER, "text_sha256")
    # Hashed before the join, so that no text is shuffled for it.
    digests = keyed.select("doc_id", *_SUSPECT, F.sha2(without_blanks(), 256).alias("text_sha256"))
    singles = digests.join(suspects, _SUSPECT, "left_anti")
    return members.unionByName(singles.selectExpr(*_SINGLE, "text_sha256"))


#: The same result stated in SQL over the table ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH d AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x09-\x0D\x20]', '', 'g')) AS text_sha256
    FROM documents
), g AS (
    SELECT text_sha256, count(*) AS group_size, arg_min(doc_id, (-chars, doc_id)) AS keep_id
    FROM d GROUP BY text_sha256
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM d JOIN g USING (text_sha256)
"""
