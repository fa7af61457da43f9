"""Word-frequency queries over text held in tables.

Each function takes a Spark session and the folder holding the input
tables (``<folder>/<name>.parquet``) and returns a lazy DataFrame. The SQL
constants beside them state the same results in plain SQL over the tables
as views of the same names; the tests compare the two.

Text columns are read with only the columns a query needs (Parquet column
pruning) and spread over the cluster's cores when the scan is small and
coarser than that (:func:`read_table_spread`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.operators.counts import sort_by_key, sum_by_key, word_count, word_count_by
from lextally.operators.filters import drop_long_lines
from lextally.operators.keyvalue import split_key_value
from lextally.operators.metrics import corpus_metrics, grouped_metrics
from lextally.operators.sketches import approx_vocabulary
from lextally.operators.tokens import token_pairs, tokenize
from lextally.operators.weights import word_weights
from lextally.session import new_work_dir
from lextally.sinks.text import write_counts
from lextally.sources.tables import read_table, read_table_spread

# Tokens as SQL: maximal runs of characters other than space, tab, LF, CR
# and form feed.
_TOKENS_SQL = r"regexp_extract_all({col}, '[^ \t\n\r\f]+')"


def _tokens_sql(col: str) -> str:
    return _TOKENS_SQL.format(col=col)


def _lines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return read_table_spread(spark, tables_dir, "text_lines", *cols)


# -- word counts -------------------------------------------------------------

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest({_tokens_sql('value')}) AS word FROM text_lines)
GROUP BY word
"""


def line_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every distinct token of ``text_lines.value``."""
    return word_count(_lines(spark, tables_dir, "value"), "value")


DOCUMENT_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT unnest({_tokens_sql('text')}) AS word FROM documents)
GROUP BY word
"""


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact frequency of every distinct token of ``documents.text``."""
    docs = read_table_spread(spark, tables_dir, "documents", "text")
    return word_count(docs, "text")


WORD_COUNT_BY_LANGUAGE_SQL = f"""
SELECT lang, word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT lang, unnest({_tokens_sql('text')}) AS word FROM documents)
GROUP BY lang, word
"""


def document_word_count_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts per language of ``documents``: ``lang``, ``word``,
    ``cnt``. Languages differ widely in size; grouping by (language, word)
    spreads even the largest over all reducers."""
    docs = read_table_spread(spark, tables_dir, "documents", "lang", "text")
    return word_count_by(docs, ["lang"], "text")


WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT source, unnest({_tokens_sql('value')}) AS word FROM text_lines)
GROUP BY source, word
"""


def word_count_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact word counts per source feed of ``text_lines``."""
    return word_count_by(_lines(spark, tables_dir, "source", "value"), ["source"], "value")


SORTED_WORD_COUNT_SQL = f"""
SELECT word, cnt FROM ({WORD_COUNT_SQL}) ORDER BY word
"""


def sorted_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of ``text_lines`` in ascending UTF-8 byte order of word."""
    return sort_by_key(line_word_count(spark, tables_dir), "word")


# -- tokens ------------------------------------------------------------------

TOKENIZE_SQL = f"""
SELECT line_id, unnest({_tokens_sql('value')}) AS word FROM text_lines
"""


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of ``text_lines.value``: ``line_id``,
    ``word``."""
    return tokenize(_lines(spark, tables_dir, "line_id", "value"), "value", keep=["line_id"])


TOKEN_PAIRS_SQL = f"""
SELECT unnest({_tokens_sql('value')}) AS word, CAST(1 AS BIGINT) AS cnt FROM text_lines
"""


def line_token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unsummed ``(word, 1)`` pairs for every token of ``text_lines``."""
    return token_pairs(_lines(spark, tables_dir, "value"), "value")


# -- counters ----------------------------------------------------------------

CORPUS_METRICS_SQL = f"""
WITH tok AS (SELECT unnest({_tokens_sql('value')}) AS word FROM text_lines)
SELECT (SELECT count(*) FROM text_lines) AS n_records,
       (SELECT count(*) FROM tok) AS n_tokens,
       (SELECT count(DISTINCT word) FROM tok) AS n_words
"""


def line_corpus_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: rows, token occurrences and distinct tokens of
    ``text_lines``."""
    return corpus_metrics(_lines(spark, tables_dir, "value"), "value")


SOURCE_METRICS_SQL = f"""
WITH tok AS (SELECT source, unnest({_tokens_sql('value')}) AS word FROM text_lines),
     r AS (SELECT source, count(*) AS n_records FROM text_lines GROUP BY source),
     t AS (SELECT source, count(*) AS n_tokens, count(DISTINCT word) AS n_words
           FROM tok GROUP BY source)
SELECT r.source, r.n_records,
       CAST(coalesce(t.n_tokens, 0) AS BIGINT) AS n_tokens,
       CAST(coalesce(t.n_words, 0) AS BIGINT) AS n_words
FROM r LEFT JOIN t ON r.source = t.source
"""


def source_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source feed: rows, token occurrences and distinct tokens."""
    return grouped_metrics(_lines(spark, tables_dir, "source", "value"), ["source"], "value")


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens of ``text_lines.value`` from a
    fixed-size sketch."""
    return approx_vocabulary(_lines(spark, tables_dir, "value"), (), "value")


def approx_vocabulary_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct tokens per source feed."""
    return approx_vocabulary(_lines(spark, tables_dir, "source", "value"), ["source"], "value")


# -- filters and key/value lines ---------------------------------------------

# The line length limit of the stored lines, in bytes including one
# terminator byte.
LINE_LIMIT_BYTES = 1024

MAX_LINE_FILTER_SQL = f"""
SELECT * FROM text_lines WHERE strlen(value) + 1 < {LINE_LIMIT_BYTES}
"""


def short_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``text_lines`` rows whose value, plus one terminator byte, stays
    below the byte limit; all columns kept."""
    return drop_long_lines(read_table(spark, tables_dir, "text_lines"), "value", LINE_LIMIT_BYTES)


KEY_VALUE_SPLIT_SQL = """
SELECT line_id,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, 1, strpos(value, chr(9)) - 1)
            ELSE value END AS key,
       CASE WHEN strpos(value, chr(9)) > 0 THEN substr(value, strpos(value, chr(9)) + 1)
            ELSE '' END AS value
FROM keyed_lines
"""


def keyed_line_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``keyed_lines`` cut at the first tab into ``key`` and ``value``."""
    lines = read_table(spark, tables_dir, "keyed_lines").select("line_id", "value")
    return split_key_value(lines, "value", "\t", keep=["line_id"])


# -- sums over documents -----------------------------------------------------

SOURCE_CHAR_TOTALS_SQL = """
SELECT source, CAST(sum(n_chars) AS BIGINT) AS cnt FROM documents GROUP BY source
"""


def source_char_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total ``n_chars`` per ``source`` of ``documents`` (values added,
    rows not counted)."""
    docs = read_table(spark, tables_dir, "documents").select("source", "n_chars")
    return sum_by_key(docs, "source", "n_chars")



# -- export ------------------------------------------------------------------

EXPORTED_LINES_SQL = f"""
SELECT concat(word, chr(9), cnt) AS value FROM ({WORD_COUNT_SQL})
"""


def export_line_word_counts(spark: SparkSession, tables_dir: str, output: str) -> None:
    """Write the word counts of ``text_lines`` as one sorted, unescaped
    ``word<TAB>count`` file (plus ``_SUCCESS``) into the new folder
    ``output``."""
    write_counts(line_word_count(spark, tables_dir), output)


def exported_word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the word counts of ``text_lines`` to a new folder in the work
    area and return the exported lines as read back (``value``)."""
    output = new_work_dir(spark, "word_count_export")
    export_line_word_counts(spark, tables_dir, output)
    return spark.read.text(output)


# Shards of the scalable export.
EXPORT_SHARDS = 4

SHARDED_EXPORT_SQL = f"""
SELECT concat(word, chr(9), cnt) AS value,
       CAST(list_reduce(
              list_prepend(1::BIGINT,
                list_transform(regexp_extract_all(hex(encode(word)), '..'),
                               lambda x: ('0x' || x)::BIGINT)),
              lambda h, b: (31 * h + (CASE WHEN b > 127 THEN b - 256 ELSE b END) + 2147483648)
                           % 2147483648) % {EXPORT_SHARDS} AS INTEGER) AS shard
FROM ({WORD_COUNT_SQL})
"""


def sharded_exported_word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the word counts of ``text_lines`` as ``EXPORT_SHARDS`` sorted
    ``word<TAB>count`` files written in parallel (a word's file is its byte
    hash shard) and return the lines read back with the shard taken from
    each file's name: ``value``, ``shard``."""
    output = new_work_dir(spark, "word_count_sharded_export")
    write_counts(line_word_count(spark, tables_dir), output, shards=EXPORT_SHARDS)
    return spark.read.text(output).select(
        "value",
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int").alias("shard"),
    )


TOP_WORDS_BY_SOURCE_SQL = r"""
WITH counts AS (
    SELECT source, word, count(*) AS cnt
    FROM (SELECT source, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
    GROUP BY source, word
)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt
FROM counts QUALIFY rank <= 100
"""


def top_words_by_source(spark: SparkSession, tables_dir: str, limit: int = 100) -> DataFrame:
    """The ``limit`` most frequent words of each source feed, ranked; ties go to the word
    that sorts first. Each task keeps only its own top words of a source before they meet."""
    order = Window.partitionBy("source").orderBy(F.desc("cnt"), "word")
    ranked = word_count_by_source(spark, tables_dir).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= limit).select("source", "rank", "word", "cnt")


DOCUMENT_WORD_WEIGHTS_SQL = r"""
WITH counts AS (
    SELECT doc_id, word, count(*) AS cnt
    FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
    GROUP BY doc_id, word
), spread AS (
    SELECT word, count(*) AS n_docs FROM counts GROUP BY word
)
SELECT doc_id, word, cnt, n_docs, cnt * ln((SELECT count(DISTINCT doc_id) FROM counts) / n_docs) AS weight
FROM counts JOIN spread USING (word)
"""


def document_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of every document, weighed by how often it occurs there and how few
    documents hold it, to find each document's telling words."""
    return word_weights(read_table_spread(spark, tables_dir, "documents", "doc_id", "text"))
