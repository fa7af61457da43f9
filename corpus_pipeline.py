"""The corpus pipeline: documents in, packed training sequences out.

Each stage reads what the one before it kept and returns rows of the same columns; the
last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lextally.llm.exact_dedup import drop_exact_duplicates
from lextally.llm.language import known_language
from lextally.llm.mixing import repeat_documents
from lextally.llm.near_dedup import drop_near_duplicates
from lextally.llm.packing import pack_documents
from lextally.llm.staging import stored
from lextally.llm.tokens import tokenizer_file
from lextally.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language that the labelled ones teach."""
    return known_language(docs)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: texts that share 80% of their
    five-word shingles, directly or over others."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return repeat_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_distinct_contents),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each one's result stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
