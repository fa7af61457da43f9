"""Inputs that differ from plain text folders, and job options that shape records."""

import os

import pytest

from lextally.plans.job import run_word_count
from lextally.plans.per_file import folder_file_lines, folder_file_metrics
from lextally.sinks.sequence import read_sequence_counts
from lextally.sources.files import read_key_values, read_lines, read_weighted_lines


def put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_malformed_byte_before_the_separator(spark, tmp_dir):
    put(f"{tmp_dir}/in/a.txt", b"k\xe2\ta b\n")
    assert [r.value for r in read_key_values(spark, f"{tmp_dir}/in").collect()] == ["a b"]
    found = run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", input_format="key_value")
    assert found == {"n_records": 1, "n_tokens": 2, "n_words": 2}
    # The limit counts the stored bytes: six and a terminator, not the repaired eight.
    limited = dict(input_format="key_value", max_line_bytes=8)
    assert run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/short", **limited)["n_tokens"] == 2


def test_file_names_are_kept_as_stored(spark, tmp_dir):
    names = ["with space.txt", "100%.txt", "a+b.txt", "x[1].txt"]
    for name in names:
        put(f"{tmp_dir}/in/{name}", b"a b\n")
    put(f"{tmp_dir}/in/no lines.txt", b"")
    found = {os.path.basename(r.path): tuple(r)[1:] for r in folder_file_metrics(spark, f"{tmp_dir}/in").collect()}
    assert found == {name: (1, 2, 2) for name in names} | {"no lines.txt": (0, 0, 0)}
    assert folder_file_metrics(spark, f"{tmp_dir}/in").count() == 5


def test_line_numbers_survive_other_splits(spark, tmp_dir):
    put(f"{tmp_dir}/in/a.txt", b"".join(b"line %d\n" % i for i in range(20_000)))
    spark.conf.set("spark.sql.files.minPartitionNum", "4")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        lines = folder_file_lines(spark, f"{tmp_dir}/in")
        spark.conf.set("spark.sql.files.minPartitionNum", "7")
        found = sorted((r.line_no, r.value) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == [(i, f"line {i}") for i in range(20_000)]


def test_many_folders_share_a_scan(spark, tmp_dir):
    """One scan for all folders listed once, one for those listed twice."""
    folders = [f"{tmp_dir}/day-{n}" for n in range(100)]
    for n, folder in enumerate(folders):
        put(f"{folder}/a.txt", b"line %d\n" % n)
    lines = read_lines(spark, [*folders, *folders[:3]])
    expected = [f"line {n}" for n in [*range(100), 0, 1, 2]]
    assert sorted(r.value for r in lines.collect()) == sorted(expected)
    assert lines._jdf.queryExecution().executedPlan().toString().count("FileScan text") == 2
