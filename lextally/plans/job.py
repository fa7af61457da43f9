"""The word count job: files in, sorted ``word<TAB>count`` files out.

One call reads the inputs, tokenizes every line, counts each distinct
token exactly, writes the counts and returns the job's data counters. The
plan Spark runs for the default options is::

    scan text -> repair UTF-8 -> explode tokens -> partial count
      -> shuffle on word -> final count -> one partition, sort by word
      -> write lines

Counting is fully parallel; only the already-aggregated counts meet in one
task when a single output file is asked for (``shards=1``). Larger
vocabularies should use ``shards=None`` (files sorted throughout) or
``shards=N`` (files by a hash of the word).

The counters come from the same run: records are carried through the
aggregation (see :func:`counts_with_records`) and observed after the last
shuffle, in the stage that writes the files, where Spark applies each
task's metrics once however tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lextally.functions.text import repair_utf8, tokens_of, value_of
from lextally.operators.counts import counts_with_records
from lextally.operators.filters import drop_long_lines
from lextally.session import work_root
from lextally.sinks.sequence import write_sequence_counts, write_sequence_records
from lextally.sinks.text import count_line, lay_out_counts, write_lines
from lextally.sources.files import read_lines, read_sequence_values, read_weighted_lines
from lextally.sources.hadoop_fs import exists

INPUT_FORMATS = ("text", "key_value", "sequence")
OUTPUT_FORMATS = ("text", "sequence")


def job_input(
    spark: SparkSession,
    inputs: str | Sequence[str],
    input_format: str = "text",
    recursive: bool = False,
    line_sep: str | None = None,
    key_sep: str = "\t",
    weighted: bool = True,
) -> DataFrame:
    """The job's input records as ``value`` (raw text, whole lines even for
    key/value input) and ``weight``."""
    if input_format not in INPUT_FORMATS:
        raise ValueError(f"input_format must be one of {INPUT_FORMATS}")
    if input_format == "sequence":
        paths = [inputs] if isinstance(inputs, str) else list(inputs)
        frames = [read_sequence_values(spark, p, recursive) for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.withColumn("weight", F.lit(1).cast("bigint"))
    if weighted:
        lines = read_weighted_lines(spark, inputs, recursive=recursive, line_sep=line_sep)
    else:
        lines = read_lines(spark, inputs, recursive=recursive, line_sep=line_sep).withColumn(
            "weight", F.lit(1).cast("bigint")
        )
    return lines


def run_word_count(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    *,
    input_format: str = "text",
    recursive: bool = False,
    line_sep: str | None = None,
    key_sep: str = "\t",
    max_line_bytes: int | None = None,
    aggregate: bool = True,
    shards: int | None = 1,
    sep: str = "\t",
    compression: str | None = None,
    output_format: str = "text",
) -> dict:
    """Count the words of ``inputs`` and write them to the new folder
    ``output``; return ``{"n_records", "n_tokens", "n_words"}``.

    Options: ``recursive`` reads whole folder trees; several ``inputs`` form
    a bag (a path listed twice counts twice); ``line_sep`` ends records at
    a custom string; ``input_format="key_value"`` counts only the text after
    each line's first ``key_sep``, ``"sequence"`` reads the text values of
    sequence files; ``max_line_bytes`` drops lines whose stored bytes plus
    one terminator byte reach the limit; ``aggregate=False`` writes one
    unsorted ``word<sep>1`` line per token occurrence (``n_words`` is then
    None); ``shards``, ``sep`` and ``compression`` shape text output;
    ``output_format="sequence"`` writes (Text, IntWritable) records.

    A missing input or an existing output folder raises before any data is
    written."""
    if output_format not in OUTPUT_FORMATS:
        raise ValueError(f"output_format must be one of {OUTPUT_FORMATS}")
    if exists(spark, output):
        raise FileExistsError(f"output folder {output} already exists")
    lines = job_input(
        spark, inputs, input_format, recursive, line_sep, key_sep, weighted=aggregate
    )
    if max_line_bytes is not None:
        lines = drop_long_lines(lines, "value", max_line_bytes)
    if input_format == "key_value":
        # A malformed byte before the separator would hide it, so repair first.
        lines = lines.select(value_of(repair_utf8("value"), key_sep).alias("value"), "weight")
    arr = tokens_of(repair_utf8("value"))

    if not aggregate:
        return _run_map_only(lines, arr, output, sep, compression, output_format)

    counts = counts_with_records(lines, tokens=arr, weight="weight")
    totals = [
        F.coalesce(F.sum("n_rec"), F.lit(0)).alias("n_records"),
        F.coalesce(F.sum("cnt"), F.lit(0)).alias("n_tokens"),
        F.count("word").alias("n_words"),
    ]
    if output_format == "sequence":
        # Sequence output leaves the DataFrame API, where observed metrics
        # are not reported; materialise the (vocabulary-sized) counts once
        # in the checkpoint folder and take the counters from them.
        work_root(spark)
        counts = counts.checkpoint(eager=True)
        row = counts.agg(*totals).first()
        write_sequence_counts(counts.where(F.col("word").isNotNull()), output, shards, compression)
        return {k: int(row[k]) for k in ("n_records", "n_tokens", "n_words")}

    obs = Observation("word_count_job")
    laid = lay_out_counts(counts, shards).observe(obs, *totals)
    out = laid.where(F.col("word").isNotNull()).select(count_line(sep).alias("value"))
    write_lines(out, output, compression)
    m = obs.get
    return {k: int(m[k]) for k in ("n_records", "n_tokens", "n_words")}


def _run_map_only(
    lines: DataFrame, arr, output: str, sep: str, compression: str | None, output_format: str
) -> dict:
    if output_format == "sequence":
        lines = lines.select(arr.alias("words"))
        totals = lines.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
        write_sequence_records(lines.select(F.explode("words").alias("word"), F.lit(1).alias("cnt")), output, compression)
        return {"n_records": int(totals[0]), "n_tokens": int(totals[1]), "n_words": None}
    exploded = lines.select(F.posexplode_outer(arr).alias("pos", "word"))
    obs = Observation("map_only_job")
    observed = exploded.observe(
        obs,
        F.count(F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.lit(1))).alias("n_records"),
        F.count("word").alias("n_tokens"),
    )
    pairs = observed.where(F.col("word").isNotNull()).select(
        F.concat(F.col("word"), F.lit(sep + "1")).alias("value")
    )
    write_lines(pairs, output, compression)
    m = obs.get
    return {"n_records": int(m["n_records"]), "n_tokens": int(m["n_tokens"]), "n_words": None}
