"""Stored-file queries against a plain-Python reading of the same bytes."""

import bz2
import gzip
import os
import re
import zlib
from collections import Counter

import duckdb
import pytest

from lextally.plans import stored_files
from lextally.sources.files import decode_files, file_lines

TOKEN = re.compile(r"[^ \t\n\r\f]+")


def decompress(path, data):
    if path.endswith(".gz"):
        return gzip.decompress(data) if data else b""
    if path.endswith(".bz2"):
        return bz2.decompress(data) if data else b""
    if path.endswith(".deflate"):
        return zlib.decompress(data) if data else b""
    return data


def lines_of(path, data):
    text = decompress(path, data).decode("utf-8", "replace")
    if text.startswith("\ufeff"):
        text = text[1:]
    if not text:
        return []
    parts = re.split(r"\r\n|\r|\n", text)
    return parts[:-1] if text.endswith(("\n", "\r")) else parts


def visible(path):
    if not path.startswith("corpus/"):
        return False
    return not any(c.startswith(("_", ".")) for c in path[len("corpus/"):].split("/"))


@pytest.fixture(scope="module")
def stored(sf001):
    rows = duckdb.connect().execute(
        f"SELECT file_id, path, content FROM read_parquet('{sf001}/text_files.parquet')"
    ).fetchall()
    return [(i, p, bytes(c)) for i, p, c in rows]


def test_repaired_texts(spark, sf001, stored):
    got = {r.file_id: r.text for r in stored_files.repaired_file_texts(spark, sf001).collect()}
    assert got == {i: decompress(p, c).decode("utf-8", "replace") for i, p, c in stored}


def test_ingested_lines(spark, sf001, stored):
    got = Counter((r.path, r.line_no, r.value) for r in stored_files.ingested_file_lines(spark, sf001).collect())
    want = Counter(
        (p, n, line) for _, p, c in stored if visible(p) for n, line in enumerate(lines_of(p, c))
    )
    assert got == want


def test_file_word_counts(spark, sf001, stored):
    got = Counter({(r.path, r.word): r.cnt for r in stored_files.file_word_counts(spark, sf001).collect()})
    want = Counter()
    for _, p, c in stored:
        if visible(p):
            for line in lines_of(p, c):
                want.update((p, w) for w in TOKEN.findall(line))
    assert got == want


def test_file_metrics(spark, sf001, stored):
    got = {r.path: (r.n_records, r.n_tokens, r.n_words) for r in stored_files.file_metrics(spark, sf001).collect()}
    want = {}
    for _, p, c in stored:
        if visible(p):
            lines = lines_of(p, c)
            toks = [w for line in lines for w in TOKEN.findall(line)]
            want[p] = (len(lines), len(toks), len(set(toks)))
    assert got == want
    assert any(v == (0, 0, 0) for v in want.values())


def test_line_rules(spark):
    # Made-up file bytes covering every line-ending and mark rule.
    rows = [
        ("x/a.txt", b"\xef\xbb\xbfa\r\nb\rc\n\n\xef\xbb\xbfd"),
        ("x/b.txt", b"one\n"),
        ("x/c.txt", b""),
        ("x/d.txt.gz", gzip.compress(b"\xef\xbb\xbfz\r")),
        ("x/e.deflate", zlib.compress(b"q\xffr\n")),
    ]
    df = spark.createDataFrame(rows, "path STRING, content BINARY")
    got = sorted((r.path, r.line_no, r.value) for r in file_lines(df).collect())
    assert got == [
        ("x/a.txt", 0, "a"),
        ("x/a.txt", 1, "b"),
        ("x/a.txt", 2, "c"),
        ("x/a.txt", 3, ""),
        ("x/a.txt", 4, "\ufeffd"),
        ("x/b.txt", 0, "one"),
        ("x/d.txt.gz", 0, "z"),
        ("x/e.deflate", 0, "q\ufffdr"),
    ]
    texts = {r.path: r.text for r in decode_files(df).collect()}
    assert texts["x/c.txt"] == "" and texts["x/a.txt"].startswith("\ufeff")


def test_repair_is_idempotent(spark):
    from pyspark.sql import functions as F

    from lextally.functions.text import repair_utf8

    # Made-up malformed byte sequences: stray continuation, FF, truncated,
    # encoded surrogate, overlong.
    bad = [b"a\x80b", b"\xff", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf", b"ok"]
    df = spark.createDataFrame([(b,) for b in bad], "b BINARY")
    once = df.select(repair_utf8(F.col("b").cast("string")).alias("t"))
    twice = once.select(repair_utf8("t").alias("t"))
    assert [r.t for r in once.collect()] == [b.decode("utf-8", "replace") for b in bad]
    assert [r.t for r in twice.collect()] == [r.t for r in once.collect()]


def test_lines_of_a_folder(spark, tmp_dir):
    from lextally.sources.files import read_files

    os.makedirs(f"{tmp_dir}/in/sub/_hidden")
    with open(f"{tmp_dir}/in/a.txt.gz", "wb") as f:
        f.write(gzip.compress(b"x\r\ny\n"))
    with open(f"{tmp_dir}/in/sub/b.txt", "wb") as f:
        f.write(b"z")
    with open(f"{tmp_dir}/in/sub/_hidden/c.txt", "wb") as f:
        f.write(b"never")
    got = sorted((r.path.rsplit("/", 1)[-1], r.line_no, r.value) for r in file_lines(read_files(spark, f"{tmp_dir}/in")).collect())
    assert got == [("a.txt.gz", 0, "x"), ("a.txt.gz", 1, "y"), ("b.txt", 0, "z")]


def test_repair_text_keeps_columns(spark):
    from lextally.operators.filters import repair_text

    # Made-up rows: one with a stray FF byte, one valid, one null.
    df = spark.createDataFrame([(1, b"a\xffb"), (2, b"ok"), (3, None)], "id BIGINT, b BINARY")
    df = df.select("id", df.b.cast("string").alias("text"))
    out = repair_text(df, "text")
    assert out.columns == ["id", "text"]
    assert sorted(out.collect(), key=lambda r: r.id) == [(1, "a\ufffdb"), (2, "ok"), (3, None)]


def test_folder_lines_across_splits(spark, tmp_dir):
    from lextally.plans.per_file import folder_file_lines

    # Made-up files: one large plain file read in many small splits, mixed
    # line ends, a leading byte-order mark, a compressed file and small files
    # that share a task.
    body = b"\xef\xbb\xbf" + b"".join(
        (b"line %d word\r\n" if i % 3 == 0 else b"line %d\n" if i % 3 == 1 else b"l%d\r") % i for i in range(3000)
    )
    os.makedirs(f"{tmp_dir}/in/sub")
    with open(f"{tmp_dir}/in/big.txt", "wb") as f:
        f.write(body)
    with open(f"{tmp_dir}/in/sub/z.txt.gz", "wb") as f:
        f.write(gzip.compress(b"g0\ng1\n"))
    for i in range(5):
        with open(f"{tmp_dir}/in/s{i}.txt", "wb") as f:
            f.write(b"s\nt" * (i + 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        got = sorted(
            (r.path.rsplit("/", 1)[-1], r.line_no, r.value)
            for r in folder_file_lines(spark, f"{tmp_dir}/in").collect()
        )
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for name in ["big.txt", "sub/z.txt.gz"] + [f"s{i}.txt" for i in range(5)]:
        with open(f"{tmp_dir}/in/{name}", "rb") as f:
            data = f.read()
        for n, line in enumerate(lines_of(name, data)):
            want.append((name.rsplit("/", 1)[-1], n, line))
    assert got == sorted(want)


def test_word_index_and_day_metrics(spark):
    from lextally.plans.stored_files import metrics_by_day, word_index

    # Made up for the test.
    files = spark.createDataFrame(
        [
            ("corpus/2026-10-01/a.txt", b"a b a\nb\n\na"),
            ("corpus/2026-10-01/retry/b.gz", gzip.compress(b"a c\r\n")),
            ("corpus/2026-10-01/empty", b""),
            ("corpus/c.txt", b"\n"),
        ],
        "path STRING, content BINARY",
    )
    index = {(r.word, r.path[7:]): (r.cnt, r.lines) for r in word_index(files).collect()}
    assert index == {
        ("a", "2026-10-01/a.txt"): (3, [0, 3]),
        ("b", "2026-10-01/a.txt"): (2, [0, 1]),
        ("a", "2026-10-01/retry/b.gz"): (1, [0]),
        ("c", "2026-10-01/retry/b.gz"): (1, [0]),
    }
    days = {tuple(r) for r in metrics_by_day(files).collect()}
    assert days == {("2026-10-01", 3, 5, 7, 3), (None, 1, 1, 0, 0)}
