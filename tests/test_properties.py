"""Laws of the counting operators, checked against brute force on built
rows, and the plan shape that makes them scale."""

import contextlib
import io
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lextally.functions.shard import shard_of
from lextally.operators.counts import merge_counts, word_count, word_count_by
from lextally.operators.keyvalue import split_key_value
from lextally.operators.metrics import corpus_metrics, grouped_metrics
from lextally.plans import lines as line_plans
from lextally.sources.tables import read_table

TOKEN = re.compile(r"[^ \t\n\r\f]+")
# Characters mixing every delimiter with look-alikes that are not
# delimiters (vertical tab, no-break space, U+3000, NUL) and some letters.
ALPHABET = " \t\n\r\f\x0b\xa0　\x00abéZ,"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), max_size=8)


def python_count(values):
    c = Counter()
    for v in values:
        if v is not None:
            c.update(TOKEN.findall(v))
    return c


@settings(max_examples=25, deadline=None)
@given(texts)
def test_word_count_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = Counter({r.word: r.cnt for r in word_count(df).collect()})
    assert got == python_count(values)
    m = corpus_metrics(df).first()
    want = python_count(values)
    assert (m.n_records, m.n_tokens, m.n_words) == (len(values), sum(want.values()), len(want))


def java_hash_shard(word, n):
    h = 1
    for b in word.encode("utf-8"):
        h = (31 * h + (b - 256 if b > 127 else b)) & 0xFFFFFFFF
    return (h & 0x7FFFFFFF) % n


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=10), st.integers(1, 9))
def test_shard_matches_formula(spark, words, n):
    df = spark.createDataFrame([(w,) for w in words], "word STRING")
    got = [r.s for r in df.select(shard_of("word", n).alias("s")).collect()]
    assert got == [java_hash_shard(w, n) for w in words]


def test_shard_examples(spark):
    df = spark.createDataFrame([(w,) for w in ["blue", "fish", "one", "red", ""]], "word STRING")
    assert [r.s for r in df.select(shard_of("word", 4).alias("s")).collect()] == [3, 1, 1, 0, 1]


def test_merge_of_split_equals_whole(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text")
    whole = word_count(docs, "text")
    odd = word_count(docs.where(F.col("doc_id") % 2 == 1), "text")
    even = word_count(docs.where(F.col("doc_id") % 2 == 0), "text")
    merged = merge_counts(odd, even)
    assert sorted(merged.collect()) == sorted(whole.collect())
    regrouped = merge_counts(merge_counts(odd), merge_counts(even, even.limit(0)))
    assert sorted(regrouped.collect()) == sorted(whole.collect())


def test_partitioning_does_not_matter(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("text")
    one = word_count(docs.repartition(1), "text").collect()
    many = word_count(docs.repartition(13), "text").collect()
    assert sorted(one) == sorted(many)


def test_wide_sums(spark):
    df = spark.createDataFrame([("a", 2147483647), ("a", 1)], "word STRING, cnt BIGINT")
    assert merge_counts(df).first().cnt == 2147483648


def test_null_text_gives_no_tokens(spark):
    df = spark.createDataFrame([(None,), ("",), ("a",)], "value STRING")
    assert [(r.word, r.cnt) for r in word_count(df).collect()] == [("a", 1)]
    m = corpus_metrics(df).first()
    assert (m.n_records, m.n_tokens, m.n_words) == (3, 1, 1)


def test_empty_input_metrics(spark):
    df = spark.createDataFrame([], "value STRING")
    m = corpus_metrics(df).first()
    assert (m.n_records, m.n_tokens, m.n_words) == (0, 0, 0)


def test_hot_group(spark):
    # One group holds most rows; per-group counts still match brute force.
    rows = [("hot", "x y x")] * 200 + [("cold", "y z")] * 3 + [("empty", None)]
    df = spark.createDataFrame(rows, "source STRING, value STRING")
    got = {(r.source, r.word): r.cnt for r in word_count_by(df, ["source"]).collect()}
    assert got == {("hot", "x"): 400, ("hot", "y"): 200, ("cold", "y"): 3, ("cold", "z"): 3}
    m = {r.source: (r.n_records, r.n_tokens, r.n_words) for r in grouped_metrics(df, ["source"]).collect()}
    assert m == {"hot": (200, 600, 2), "cold": (3, 6, 2), "empty": (1, 0, 0)}


def test_key_value_round_trip(spark):
    lines = ["k\tv", "notab", "\tleading", "trailing\t", "a b\tc\td", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    rows = {r.line_id: (r.key, r.value) for r in split_key_value(df, keep=["line_id"]).collect()}
    assert rows == {
        0: ("k", "v"),
        1: ("notab", ""),
        2: ("", "leading"),
        3: ("trailing", ""),
        4: ("a b", "c\td"),
        5: ("", ""),
    }


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_word_count_plan(spark, sf001):
    plan = plan_of(line_plans.line_word_count(spark, sf001))
    assert "partial_count" in plan
    assert plan.count("hashpartitioning(word") == 1
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", plan).group(1)
    # Only the text column is read (plus the row position used to spread
    # a small table over the cores).
    assert read_schema in ("struct<value:string>", "struct<value:string,_tmp_metadata_row_index:bigint>")
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_metrics_plan_has_no_join(spark, sf001):
    plan = plan_of(line_plans.source_metrics(spark, sf001))
    assert "Join" not in plan
    assert re.search(r"ReadSchema: struct<source:string,value:string[,>]", plan)
    assert plan.count("partial_") >= 2


def test_approx_vocabulary_edges(spark):
    from lextally.operators.sketches import approx_vocabulary

    empty = spark.createDataFrame([], "value STRING")
    assert approx_vocabulary(empty).first().n_words_est == 0.0
    blank = spark.createDataFrame([(None,), ("  ",)], "value STRING")
    assert approx_vocabulary(blank).first().n_words_est == 0.0
    rows = [("a", f"w{i} w{i}") for i in range(3000)] + [("b", None)]
    df = spark.createDataFrame(rows, "source STRING, value STRING")
    est = {r.source: r.n_words_est for r in approx_vocabulary(df, ["source"]).collect()}
    assert est["b"] == 0.0 and abs(est["a"] - 3000) <= 150
    forward = approx_vocabulary(df.repartition(1).sortWithinPartitions("value")).first()
    backward = approx_vocabulary(df.repartition(3).sortWithinPartitions(F.col("value").desc())).first()
    assert forward.n_words_est == backward.n_words_est


def test_spread_follows_the_session_setting(spark, sf001):
    from lextally.sources.tables import INPUT_PARTITIONS, read_table_spread

    plain = read_table(spark, sf001, "documents").select("doc_id", "text")
    as_stored = read_table_spread(spark, sf001, "documents", "doc_id", "text")
    assert as_stored.rdd.getNumPartitions() == plain.rdd.getNumPartitions()
    spark.conf.set(INPUT_PARTITIONS, "5")
    try:
        spread = read_table_spread(spark, sf001, "documents", "doc_id", "text")
    finally:
        spark.conf.unset(INPUT_PARTITIONS)
    assert spread.rdd.getNumPartitions() == 5
    assert sorted(spread.collect()) == sorted(plain.collect())


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="ab \t", max_size=8), min_size=1, max_size=8))
def test_key_value_split_matches_python(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    got = {r.line_id: (r.key, r.value) for r in split_key_value(df, keep=["line_id"]).collect()}
    want = {i: tuple(v.split("\t", 1)) if "\t" in v else (v, "") for i, v in enumerate(lines)}
    assert got == want


def test_sum_by_key_null_rules(spark):
    from lextally.operators.counts import sum_by_key

    # Made-up rows: a null key, a group whose values are all null, repeated rows.
    rows = [("a", 1), ("a", 1), (None, 5), (None, None), ("b", None), ("B", 2), ("a ", 3)]
    df = spark.createDataFrame(rows, "source STRING, n BIGINT")
    got = {r.source: r.cnt for r in sum_by_key(df, "source", "n").collect()}
    assert got == {"a": 2, None: 5, "b": None, "B": 2, "a ": 3}


def test_weighted_word_count(spark):
    df = spark.createDataFrame([("x y", 2), ("x", 1), (None, 3)], "value STRING, weight BIGINT")
    got = {r.word: r.cnt for r in word_count(df, "value", weight="weight").collect()}
    assert got == {"x": 3, "y": 2}


def test_output_layout(spark):
    from lextally.sinks.text import lay_out_counts

    words = [("blue", 1), ("fish", 3), ("one", 1), ("red", 1), ("a", 2), ("b", 5)]
    df = spark.createDataFrame(words, "word STRING, cnt BIGINT")
    one = lay_out_counts(df, 1)
    assert one.rdd.getNumPartitions() == 1
    assert [r.word for r in one.collect()] == sorted(w for w, _ in words)
    ranges = lay_out_counts(df.repartition(3), None).rdd.glom().collect()
    assert [r.word for part in ranges for r in part] == sorted(w for w, _ in words)
    four = lay_out_counts(df, 4)
    assert four.rdd.getNumPartitions() == 4
    parts = four.rdd.glom().collect()
    for i, part in enumerate(parts):
        assert [r.word for r in part] == sorted(r.word for r in part)
        assert all(java_hash_shard(r.word, 4) == i for r in part)


def test_counter_laws(spark, sf001):
    whole = line_plans.line_corpus_metrics(spark, sf001).first()
    per_source = line_plans.source_metrics(spark, sf001).agg(
        F.sum("n_records").alias("r"), F.sum("n_tokens").alias("t"), F.max("n_words").alias("w")
    ).first()
    counts = line_plans.line_word_count(spark, sf001).agg(F.sum("cnt").alias("t"), F.count("*").alias("w")).first()
    assert (per_source.r, per_source.t) == (whole.n_records, whole.n_tokens)
    assert (counts.t, counts.w) == (whole.n_tokens, whole.n_words)
    assert per_source.w <= whole.n_words <= whole.n_tokens
