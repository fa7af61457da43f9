"""Both ways of reading lines agree with the line rules on random bytes.

Files are built from fragments mixing every line ending, byte-order marks
inside and at the start, malformed UTF-8 and ordinary text; they are made
up for the test.
"""

import gzip
import os
import re
import tempfile
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lextally.functions.text import repair_utf8, tokens_of
from lextally.sources.files import file_lines, read_lines

FRAGMENTS = [b"a", b"b c", b" ", b"\t", b"\r", b"\n", b"\r\n", b"\xef\xbb\xbf", b"\xff", b"\xc3\xa9", b"\xe2\x82", b"\x0b", b"\x00"]
contents = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map(b"".join)
TOKEN = re.compile(r"[^ \t\n\r\f]+")


def python_lines(data: bytes) -> list[str]:
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    if not data:
        return []
    parts = re.split(rb"\r\n|\r|\n", data)
    if data.endswith((b"\n", b"\r")):
        parts = parts[:-1]
    return [p.decode("utf-8", "replace") for p in parts]


@settings(max_examples=20, deadline=None)
@given(st.lists(contents, min_size=1, max_size=3), st.booleans())
def test_readers_agree(spark, files, compress):
    folder = tempfile.mkdtemp(prefix="lines-")
    rows = []
    for i, data in enumerate(files):
        name = f"f{i}.txt.gz" if compress else f"f{i}.txt"
        stored = gzip.compress(data) if compress else data
        with open(os.path.join(folder, name), "wb") as f:
            f.write(stored)
        rows.append((name, stored))
    want = Counter(line for data in files for line in python_lines(data))
    text_route = read_lines(spark, folder).select(repair_utf8("value").alias("v"))
    assert Counter(r.v for r in text_route.collect()) == want
    table = spark.createDataFrame(rows, "path STRING, content BINARY")
    got = file_lines(table).collect()
    assert Counter(r.value for r in got) == want
    for i, data in enumerate(files):
        name = f"f{i}.txt.gz" if compress else f"f{i}.txt"
        numbered = sorted((r.line_no, r.value) for r in got if r.path == name)
        assert numbered == list(enumerate(python_lines(data)))
    tokens = text_route.select(F.explode(tokens_of("v")).alias("w"))
    assert Counter(r.w for r in tokens.collect()) == Counter(
        t for line in want.elements() for t in TOKEN.findall(line)
    )
