"""Queries over partial count tables written by earlier counting runs, and
over the stored word totals table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.functions.shard import shard_of
from lextally.operators.counts import merge_counts
from lextally.plans.upsert import create_totals_table, upsert_batches
from lextally.session import new_work_dir
from lextally.sinks.versioned import VersionedTable
from lextally.sources.tables import read_table

MERGED_COUNTS_SQL = """
SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt FROM count_batches GROUP BY word
"""


def merged_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per word over every row of ``count_batches``."""
    batches = read_table(spark, tables_dir, "count_batches").select("word", "cnt")
    return merge_counts(batches)


BATCH_WORD_SUMS_SQL = """
SELECT batch_id, word, CAST(sum(cnt) AS BIGINT) AS cnt
FROM count_batches GROUP BY batch_id, word
"""


def batch_word_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per batch and word: what each run's reducers produced."""
    batches = read_table(spark, tables_dir, "count_batches").select("batch_id", "word", "cnt")
    return merge_counts(batches, keys=["batch_id"])


# Number of export shards of the stored words.
EXPORT_SHARDS = 4

WORD_SHARD_SQL = f"""
SELECT word,
       CAST(list_reduce(
              list_prepend(1::BIGINT,
                list_transform(regexp_extract_all(hex(encode(word)), '..'),
                               lambda x: ('0x' || x)::BIGINT)),
              lambda h, b: (31 * h + (CASE WHEN b > 127 THEN b - 256 ELSE b END) + 2147483648)
                        % 2147483648) % {EXPORT_SHARDS} AS INTEGER) AS shard
FROM word_totals
"""


def stored_word_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export shard of each word of ``word_totals``."""
    words = read_table(spark, tables_dir, "word_totals").select("word")
    return words.select("word", shard_of("word", EXPORT_SHARDS).alias("shard"))


UPSERTED_TOTALS_SQL = """
WITH s AS (SELECT word, CAST(sum(cnt) AS BIGINT) AS c, max(written_at) AS w
           FROM count_batches GROUP BY word)
SELECT coalesce(t.word, s.word) AS word,
       CAST(coalesce(t.cnt, 0) + coalesce(s.c, 0) AS BIGINT) AS cnt,
       coalesce(s.w, t.updated_at) AS updated_at
FROM word_totals t FULL OUTER JOIN s ON t.word = s.word
"""


def upserted_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next version of the stored totals after applying every batch.

    The stored ``word_totals`` table is loaded as the first version of a
    versioned table in the session's work folder, every batch of
    ``count_batches`` is upserted (each batch applied once, the new version
    published atomically), and the latest version is returned."""
    table = VersionedTable(spark, new_work_dir(spark, "word_totals"))
    create_totals_table(table, read_table(spark, tables_dir, "word_totals"))
    batches = read_table(spark, tables_dir, "count_batches").select(
        "batch_id", "word", "cnt", "written_at"
    )
    upsert_batches(table, batches)
    return table.read().select("word", F.col("cnt").cast("bigint").alias("cnt"), "updated_at")
