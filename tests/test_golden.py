"""Hand-written edge cases for tokenizing, decoding, reading and writing.

The inputs are small byte strings written to fresh folders; the expected
results follow from the tokenizing and file rules, not from any run.
"""

import bz2
import gzip
import os
import zlib

import pytest

from lextally.plans.job import run_word_count
from lextally.sinks.text import read_count_lines

GOLDEN = [
    ("basic", b"red fish blue fish\none fish\n", [("blue", 1), ("fish", 3), ("one", 1), ("red", 1)]),
    ("delimiters", b"  a\tb\x0cc  a \n\n \t\n", [("a", 2), ("b", 1), ("c", 1)]),
    (
        "not_delimiters",
        b"a\x0bb a\xc2\xa0b a\xe3\x80\x80b a\x00b\n",
        [("a\x00b", 1), ("a\x0bb", 1), ("a\xa0b", 1), ("a\u3000b", 1)],
    ),
    ("case_punctuation", b"Go go go, GO\n", [("GO", 1), ("Go", 1), ("go", 1), ("go,", 1)]),
    ("no_normalization", b"\xc3\xa9 e\xcc\x81\n", [("e\u0301", 1), ("\xe9", 1)]),
    ("line_endings", b"a\r\nb\rc\n\na", [("a", 2), ("b", 1), ("c", 1)]),
    ("bad_utf8", b"a\xff\na\xfe\n", [("a\ufffd", 2)]),
    ("bom", b"\xef\xbb\xbfa a\n\xef\xbb\xbfa\n", [("a", 2), ("\ufeffa", 1)]),
    (
        "byte_order",
        b"\xf0\x9f\x98\x80 \xef\xbd\x9e a Z 9 10\n",
        [("10", 1), ("9", 1), ("Z", 1), ("a", 1), ("\uff5e", 1), ("\U0001f600", 1)],
    ),
    ("quotes", b'"q" a\\b x,y\n', [('"q"', 1), ("a\\b", 1), ("x,y", 1)]),
    ("empty", b"", []),
]


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def part_files(folder):
    return sorted(n for n in os.listdir(folder) if n.startswith("part-"))


def read_output(folder, opener=open):
    out = b""
    for name in part_files(folder):
        with opener(os.path.join(folder, name), "rb") as f:
            out += f.read()
    return out


@pytest.mark.parametrize("name,data,expected", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_file(spark, tmp_dir, name, data, expected):
    write(f"{tmp_dir}/in/{name}.txt", data)
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    lines = read_output(f"{tmp_dir}/out").decode("utf-8").split("\n")[:-1] if expected else []
    got = [(w, int(c)) for w, c in (line.split("\t") for line in lines)]
    assert got == expected  # order is part of the result
    assert os.path.exists(f"{tmp_dir}/out/_SUCCESS")


def test_output_bytes(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    m = run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert len(part_files(f"{tmp_dir}/out")) == 1
    assert read_output(f"{tmp_dir}/out") == b"blue\t1\nfish\t3\none\t1\nred\t1\n"
    assert m == {"n_records": 2, "n_tokens": 6, "n_words": 4}


def test_unescaped_output(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", b'"q" a\\b x,y\n')
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert read_output(f"{tmp_dir}/out") == b'"q"\t1\na\\b\t1\nx,y\t1\n'


def test_existing_target_refused(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", b"a\n")
    os.makedirs(f"{tmp_dir}/out")
    with pytest.raises(Exception):
        run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")


def test_missing_input_fails(spark, tmp_dir):
    with pytest.raises(Exception):
        run_word_count(spark, f"{tmp_dir}/absent", f"{tmp_dir}/out")
    with pytest.raises(Exception):
        run_word_count(spark, f"{tmp_dir}/nothing-*", f"{tmp_dir}/out2")


def mixed_folder(root):
    write(f"{root}/a.txt", b"a\n")
    write(f"{root}/b.txt.gz", gzip.compress(b"b\n"))
    write(f"{root}/c.txt.bz2", bz2.compress(b"c\n"))
    write(f"{root}/d.deflate", zlib.compress(b"d\r\n"))
    write(f"{root}/_skip", b"skip\n")
    write(f"{root}/.skip", b"skip\n")
    write(f"{root}/sub/n.txt", b"n\n")
    write(f"{root}/sub/_hidden/h.txt", b"h\n")


def counts(spark, folder):
    return {r.word: r.cnt for r in read_count_lines(spark, folder).collect()}


def test_mixed_folder(spark, tmp_dir):
    mixed_folder(f"{tmp_dir}/in")
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert counts(spark, f"{tmp_dir}/out") == {"a": 1, "b": 1, "c": 1, "d": 1}


def test_glob(spark, tmp_dir):
    mixed_folder(f"{tmp_dir}/in")
    run_word_count(spark, f"{tmp_dir}/in/{{a,b}}*", f"{tmp_dir}/out")
    assert counts(spark, f"{tmp_dir}/out") == {"a": 1, "b": 1}


def test_glob_skips_hidden_matches(spark, tmp_dir):
    mixed_folder(f"{tmp_dir}/in")
    run_word_count(spark, f"{tmp_dir}/in/*", f"{tmp_dir}/out")
    # Matched folders are read one level deep; hidden matches are left out.
    assert counts(spark, f"{tmp_dir}/out") == {"a": 1, "b": 1, "c": 1, "d": 1, "n": 1}


def test_recursive(spark, tmp_dir):
    mixed_folder(f"{tmp_dir}/in")
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", recursive=True)
    assert counts(spark, f"{tmp_dir}/out") == {"a": 1, "b": 1, "c": 1, "d": 1, "n": 1}


@pytest.mark.parametrize("recursive", [False, True])
def test_repeated_path(spark, tmp_dir, recursive):
    write(f"{tmp_dir}/in/a.txt", b"a\n")
    p = f"{tmp_dir}/in/a.txt"
    m = run_word_count(spark, [p, p], f"{tmp_dir}/out", recursive=recursive)
    assert counts(spark, f"{tmp_dir}/out") == {"a": 2}
    assert m["n_records"] == 2


def test_record_delimiter(spark, tmp_dir):
    from lextally.sources.files import read_lines

    write(f"{tmp_dir}/in/a.txt", b"a b;c\nd;a")
    assert [r.value for r in read_lines(spark, f"{tmp_dir}/in", line_sep=";").collect()] == ["a b", "c\nd", "a"]
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", line_sep=";")
    assert counts(spark, f"{tmp_dir}/out") == {"a": 2, "b": 1, "c": 1, "d": 1}


def test_keyed_lines(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", b"k1\ta b\tc\nnotab\nk2\ta\n")
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", input_format="key_value")
    assert counts(spark, f"{tmp_dir}/out") == {"a": 2, "b": 1, "c": 1}


def test_line_limit(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", b"abc\nabcd\n")
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", max_line_bytes=5)
    assert counts(spark, f"{tmp_dir}/out") == {"abc": 1}


def test_four_shards(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", shards=4)
    by_shard = {}
    for name in part_files(f"{tmp_dir}/out"):
        shard = int(name.split("-")[1])
        with open(f"{tmp_dir}/out/{name}", "rb") as f:
            by_shard[shard] = [line.split(b"\t")[0] for line in f.read().split(b"\n") if line]
    assert {k: v for k, v in by_shard.items() if v} == {0: [b"red"], 1: [b"fish", b"one"], 3: [b"blue"]}


def test_pairs_only(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    m = run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", aggregate=False)
    lines = read_output(f"{tmp_dir}/out").split(b"\n")[:-1]
    assert len(lines) == 6 and lines.count(b"fish\t1") == 3
    assert m["n_records"] == 2 and m["n_tokens"] == 6


def test_compressed_output(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", compression="gzip", sep="=")
    names = part_files(f"{tmp_dir}/out")
    assert names and all(n.endswith(".gz") for n in names)
    assert read_output(f"{tmp_dir}/out", gzip.open) == b"blue=1\nfish=3\none=1\nred=1\n"


def test_sequence_round_trip(spark, tmp_dir):
    from lextally.sinks.sequence import read_sequence_counts

    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", output_format="sequence")
    rows = [(r.word, r.cnt) for r in read_sequence_counts(spark, f"{tmp_dir}/out").collect()]
    assert sorted(rows) == [("blue", 1), ("fish", 3), ("one", 1), ("red", 1)]
    assert os.path.exists(f"{tmp_dir}/out/_SUCCESS")


def test_sequence_rejects_wide_counts(spark, tmp_dir):
    from lextally.sinks.sequence import write_sequence_counts

    df = spark.createDataFrame([("a", 2**31)], "word STRING, cnt BIGINT")
    with pytest.raises(Exception):
        write_sequence_counts(df, f"{tmp_dir}/out")


def test_sequence_empty_result(spark, tmp_dir):
    from lextally.sinks.sequence import read_sequence_counts, write_sequence_counts

    df = spark.createDataFrame([], "word STRING, cnt BIGINT")
    write_sequence_counts(df, f"{tmp_dir}/out")
    assert os.path.exists(f"{tmp_dir}/out/_SUCCESS")
    assert read_sequence_counts(spark, f"{tmp_dir}/out").count() == 0


def test_sequence_input(spark, tmp_dir):
    pairs = spark.sparkContext.parallelize([("1", "a b\nc"), ("2", "a")])
    pairs.saveAsNewAPIHadoopFile(
        f"{tmp_dir}/seq",
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
        keyClass="org.apache.hadoop.io.Text",
        valueClass="org.apache.hadoop.io.Text",
    )
    m = run_word_count(spark, f"{tmp_dir}/seq", f"{tmp_dir}/out", input_format="sequence")
    assert counts(spark, f"{tmp_dir}/out") == {"a": 2, "b": 1, "c": 1}
    assert m["n_records"] == 2


def test_merge_count_folders(spark, tmp_dir):
    from lextally.plans.merge_files import merge_count_folders

    write(f"{tmp_dir}/run1/part-00000", b"a\t2147483647\nb\t1\n")
    write(f"{tmp_dir}/run1/part-00001", b"a\t1\n")
    write(f"{tmp_dir}/run2/part-00000", b"b\t2\nc\"\t5\n")
    merge_count_folders(spark, [f"{tmp_dir}/run1", f"{tmp_dir}/run2"], f"{tmp_dir}/out")
    assert read_output(f"{tmp_dir}/out") == b"a\t2147483648\nb\t3\nc\"\t5\n"
    assert len(part_files(f"{tmp_dir}/out")) == 1


def test_merge_rejects_malformed_lines(spark, tmp_dir):
    from lextally.plans.merge_files import merge_count_folders

    write(f"{tmp_dir}/run1/part-00000", b"a\t1\nno count here\n")
    with pytest.raises(Exception):
        merge_count_folders(spark, [f"{tmp_dir}/run1"], f"{tmp_dir}/out")


def test_separator_inside_word(spark, tmp_dir):
    from lextally.sinks.text import read_count_lines, write_counts

    df = spark.createDataFrame([("a=b", 3), ("=", 1)], "word STRING, cnt BIGINT")
    write_counts(df, f"{tmp_dir}/out", sep="=")
    assert read_output(f"{tmp_dir}/out") == b"==1\na=b=3\n"
    back = sorted((r.word, r.cnt) for r in read_count_lines(spark, f"{tmp_dir}/out", sep="=").collect())
    assert back == [("=", 1), ("a=b", 3)]


def test_command_line(spark, tmp_dir):
    from lextally.__main__ import main

    write(f"{tmp_dir}/in/a.txt", GOLDEN[0][1])
    m = main([f"{tmp_dir}/in", f"{tmp_dir}/in", f"{tmp_dir}/out", "--sep", "="])
    assert m == {"n_records": 4, "n_tokens": 12, "n_words": 4}
    assert read_output(f"{tmp_dir}/out") == b"blue=2\nfish=6\none=2\nred=2\n"


def test_line_limit_counts_whole_keyed_line(spark, tmp_dir):
    # The key counts toward the line length even though only the value is counted.
    write(f"{tmp_dir}/in/a.txt", b"kk\tab\nk\tab\n")
    run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", input_format="key_value", max_line_bytes=6)
    assert counts(spark, f"{tmp_dir}/out") == {"ab": 1}


def test_glob_match_with_glob_characters_in_name(spark, tmp_dir):
    write(f"{tmp_dir}/in/x[1].txt", b"bracket\n")
    write(f"{tmp_dir}/in/y{{2}}.txt", b"brace\n")
    run_word_count(spark, f"{tmp_dir}/in/*.txt", f"{tmp_dir}/out")
    assert counts(spark, f"{tmp_dir}/out") == {"bracket": 1, "brace": 1}


def test_empty_input_round_trip(spark, tmp_dir):
    write(f"{tmp_dir}/in/empty.txt", b"")
    m = run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", shards=4)
    assert m == {"n_records": 0, "n_tokens": 0, "n_words": 0}
    assert os.path.exists(f"{tmp_dir}/out/_SUCCESS")
    assert read_count_lines(spark, f"{tmp_dir}/out").count() == 0


def test_output_sorted_across_files(spark, tmp_dir):
    write(f"{tmp_dir}/in/a.txt", b"\n".join(b"w%03d both" % i for i in range(200)))
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        metrics = run_word_count(spark, f"{tmp_dir}/in", f"{tmp_dir}/out", shards=None)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    assert metrics == {"n_records": 200, "n_tokens": 400, "n_words": 201}
    files = part_files(f"{tmp_dir}/out")
    assert len(files) > 2
    lines = [line for name in files for line in open(f"{tmp_dir}/out/{name}").read().splitlines()]
    assert lines == ["both\t200"] + [f"w{i:03d}\t1" for i in range(200)]
