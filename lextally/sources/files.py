"""Reading text files: folders, globs, trees, several inputs, custom record
delimiters, key/value lines and sequence files.

Folder reads go through Spark's text source, which lists files in parallel,
splits plain files into blocks, picks the decompression codec by suffix
(``.gz``, ``.bz2``, ``.deflate``), drops a UTF-8 byte-order mark at the
start of a file and ends lines at LF, CR or CRLF. Names starting with ``_``
or ``.`` are skipped, at every level of a recursive read. The value column
holds the line's bytes as stored; malformed UTF-8 is repaired later, when
the text is tokenized.

A plain subdirectory next to files is not read unless ``recursive=True``,
and ``k=v`` subdirectories would be read as partitions; only ``value`` is
ever selected, so such layouts never add columns.

A glob is expanded first, leaving out matches whose names start with ``_``
or ``.`` (Spark's own expansion would keep them), and a glob that matches
nothing is an error.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.functions.codecs import decompressed
from lextally.functions.text import key_of, repair_utf8, value_of
from lextally.sources import hadoop_fs


def _paths(paths: str | Sequence[str]) -> list[str]:
    if isinstance(paths, str):
        return [paths]
    paths = list(paths)
    if not paths:
        raise ValueError("at least one input path is needed")
    return paths


def _expanded(spark: SparkSession, path: str) -> list[str]:
    """A glob expanded to its readable matches (hidden names left out, no
    match is an error); any other path as it is."""
    return hadoop_fs.glob_visible(spark, path) if hadoop_fs.is_glob(path) else [path]


def _text_reader(spark: SparkSession, recursive: bool, line_sep: str | None):
    reader = spark.read.format("text")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader


def _scans(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool, line_sep: str | None
) -> list[tuple[int, DataFrame]]:
    """Each distinct path scanned once, with the number of times it was listed. Paths that
    were listed equally often share a scan. Trees may overlap and key=value folders are read
    as partitions, so those are scanned by themselves."""
    groups: dict[tuple[int, str], list[str]] = {}
    for path, times in Counter(_paths(paths)).items():
        alone = path if recursive or "=" in path else ""
        groups.setdefault((times, alone), []).extend(_expanded(spark, path))
    return [(times, _text_reader(spark, recursive, line_sep).load(found)) for (times, _), found in groups.items()]


def _bag(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_weighted_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    recursive: bool = False,
    line_sep: str | None = None,
    with_path: bool = False,
) -> DataFrame:
    """Lines of the inputs as a bag: columns ``value`` and ``weight``, plus
    ``path`` (the file's URI) when ``with_path``.

    Each distinct path (file, folder or glob) is scanned once and its lines
    carry ``weight`` = the number of times the path was listed, so an input
    given twice counts twice without being read twice. Different paths that
    cover the same files still read them once per path. A missing path, or
    a glob matching nothing, raises an error when the frame is built."""
    path = [F.col("_metadata.file_path").alias("path")] if with_path else []
    return _bag([
        scan.select("value", F.lit(times).cast("bigint").alias("weight"), *path)
        for times, scan in _scans(spark, paths, recursive, line_sep)
    ])


def read_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    recursive: bool = False,
    line_sep: str | None = None,
) -> DataFrame:
    """One row (``value``) per line of the inputs, as a bag: a path listed
    twice yields its lines twice, though it is read once. ``line_sep`` ends
    records at that string instead of at LF, CR and CRLF."""
    frames = []
    for times, scan in _scans(spark, paths, recursive, line_sep):
        lines = scan.select("value")
        if times > 1:
            lines = lines.select("value", F.explode(F.sequence(F.lit(1), F.lit(times)))).select("value")
        frames.append(lines)
    return _bag(frames)


def read_key_values(
    spark: SparkSession, paths: str | Sequence[str], sep: str = "\t", recursive: bool = False
) -> DataFrame:
    """Key/value lines: ``key`` before the first ``sep`` and ``value`` after
    it (the empty string when a line has no ``sep``)."""
    lines = read_lines(spark, paths, recursive=recursive).select(repair_utf8("value").alias("value"))
    return lines.select(key_of("value", sep).alias("key"), value_of("value", sep).alias("value"))


def read_sequence_values(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Values of a sequence file of text values (keys are ignored), as a
    ``value STRING`` frame with a declared schema, so an empty input gives
    an empty frame. PySpark has no DataFrame source for this format, so the
    records pass once through Python workers; convert at the edge and keep
    the rest of the job in DataFrames."""
    rdd = spark.sparkContext.newAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        keyClass="org.apache.hadoop.io.Writable",
        valueClass="org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.input.dir.recursive": str(recursive).lower()},
    )
    return spark.createDataFrame(rdd.map(lambda kv: (kv[1],)), "value STRING")


# A path below its root is hidden when any of its components starts with
# "_" or "."; such files (checksums, logs, unfinished outputs) are skipped.
def visible_below(path: str | Column, root: str) -> Column:
    """True when ``path`` lies under folder ``root`` and no component of
    the path below ``root`` starts with ``_`` or ``.``."""
    path = F.col(path) if isinstance(path, str) else path
    prefix = root.rstrip("/") + "/"
    rest = F.substring(path, len(prefix) + 1, 2**31 - 1)
    return path.startswith(prefix) & ~rest.rlike(r"(^|/)[_.]") & (F.length(rest) > 0)


def read_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """Whole files under ``root`` as rows (``path``, ``content``), skipping
    hidden names like the text source. ``content`` is read only when a later
    step selects it; a listing that keeps only ``path`` reads no data."""
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(root).select("path", "content")


def decode_files(files: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Stored file bytes to text: decompress by the ``path`` suffix, then
    decode UTF-8 with each maximal ill-formed subpart replaced by U+FFFD.
    Valid text, byte-order marks included, is unchanged. Output columns:
    ``*keep``, ``text``."""
    raw = decompressed("path", "content").cast("string")
    return files.select(*keep, repair_utf8(raw).alias("text"))


# The UTF-8 byte-order mark, as a character.
_BOM = "\ufeff"


def file_lines(files: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Rows ``*keep``, ``line_no`` (BIGINT, from 0), ``value`` for each line
    of each file of ``files`` (``path``, ``content``).

    Follows a line reader's rules: one UTF-8 byte-order mark at the start
    of a file is dropped (a mark elsewhere stays); lines end at LF, CR or
    CRLF; a terminator at the end of the file starts no extra line; an
    empty file has no lines. Text is decompressed by suffix and repaired.

    Each file is one row while it is split, so one file must fit in a
    task's memory; line numbering is sequential within a file anyway."""
    text = decode_files(files, keep).withColumn(
        "text",
        F.when(F.col("text").startswith(_BOM), F.expr("substring(text, 2)")).otherwise(F.col("text")),
    )
    whole = F.col("text")
    terminator = F.when(whole.endswith("\r\n"), 2).when(whole.endswith("\n") | whole.endswith("\r"), 1).otherwise(0)
    body = whole.substr(F.lit(1), F.length(whole) - terminator)
    lines = F.when(whole != "", F.split(body, r"\r\n|\r|\n", -1))
    return text.select(
        *keep, F.posexplode(lines).alias("line_no", "value")
    ).withColumn("line_no", F.col("line_no").cast("bigint"))
