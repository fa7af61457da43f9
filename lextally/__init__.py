"""Exact word-frequency analysis of large text collections on Spark.

The most used entry points, re-exported here:

* :func:`run_word_count` - files in, sorted ``word<TAB>count`` files out;
* :func:`word_count`, :func:`word_count_by` - counts of a DataFrame column;
* :func:`corpus_metrics`, :func:`grouped_metrics` - records, tokens and
  distinct words;
* :func:`merge_counts` - merge count tables from separate runs;
* :func:`tokens_of` - the tokenizer as a column expression.
"""

from lextally.functions.text import TOKEN_PATTERN, tokens_of
from lextally.operators.counts import merge_counts, sort_by_key, word_count, word_count_by
from lextally.operators.metrics import corpus_metrics, grouped_metrics
from lextally.plans.job import run_word_count

__all__ = [
    "TOKEN_PATTERN",
    "corpus_metrics",
    "grouped_metrics",
    "merge_counts",
    "run_word_count",
    "sort_by_key",
    "tokens_of",
    "word_count",
    "word_count_by",
]
