"""Table queries against the same results stated in SQL."""

import pytest

from lextally.plans import batches, lines
from tests.oracle import assert_matches

CASES = [
    (lines.line_word_count, lines.WORD_COUNT_SQL),
    (lines.document_word_count, lines.DOCUMENT_WORD_COUNT_SQL),
    (lines.word_count_by_source, lines.WORD_COUNT_BY_SOURCE_SQL),
    (lines.document_word_count_by_language, lines.WORD_COUNT_BY_LANGUAGE_SQL),
    (lines.line_tokens, lines.TOKENIZE_SQL),
    (lines.line_token_pairs, lines.TOKEN_PAIRS_SQL),
    (lines.line_corpus_metrics, lines.CORPUS_METRICS_SQL),
    (lines.source_metrics, lines.SOURCE_METRICS_SQL),
    (lines.short_lines, lines.MAX_LINE_FILTER_SQL),
    (lines.keyed_line_split, lines.KEY_VALUE_SPLIT_SQL),
    (lines.source_char_totals, lines.SOURCE_CHAR_TOTALS_SQL),
    (lines.document_word_weights, lines.DOCUMENT_WORD_WEIGHTS_SQL),
    (batches.merged_batch_counts, batches.MERGED_COUNTS_SQL),
    (batches.batch_word_sums, batches.BATCH_WORD_SUMS_SQL),
    (batches.stored_word_shards, batches.WORD_SHARD_SQL),
    (batches.upserted_word_totals, batches.UPSERTED_TOTALS_SQL),
    (lines.exported_word_count_lines, lines.EXPORTED_LINES_SQL),
    (lines.sharded_exported_word_count_lines, lines.SHARDED_EXPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


def test_sorted_word_count_order(spark, sf001):
    assert_matches(lines.sorted_word_count(spark, sf001), sf001, lines.SORTED_WORD_COUNT_SQL, ordered=True)


ODD_CASES = [
    (lines.document_word_count, lines.DOCUMENT_WORD_COUNT_SQL),
    (lines.document_word_count_by_language, lines.WORD_COUNT_BY_LANGUAGE_SQL),
    (lines.source_char_totals, lines.SOURCE_CHAR_TOTALS_SQL),
    (lines.document_word_weights, lines.DOCUMENT_WORD_WEIGHTS_SQL),
    (lines.line_word_count, lines.WORD_COUNT_SQL),
    (lines.line_corpus_metrics, lines.CORPUS_METRICS_SQL),
    (lines.short_lines, lines.MAX_LINE_FILTER_SQL),
    (lines.keyed_line_split, lines.KEY_VALUE_SPLIT_SQL),
    (lines.top_words_by_source, lines.TOP_WORDS_BY_SOURCE_SQL),
    (batches.merged_batch_counts, batches.MERGED_COUNTS_SQL),
    (batches.batch_word_sums, batches.BATCH_WORD_SUMS_SQL),
    (batches.upserted_word_totals, batches.UPSERTED_TOTALS_SQL),
]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_odd_tables(spark, query, sql):
    import os

    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    assert_matches(query(spark, odd), odd, sql)
