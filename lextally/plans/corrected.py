"""Word counts of a folder whose files are corrected, withdrawn and added.

Each run compares the folder with the list of files that the stored table stands for. Only
files that are new or have changed are read. What a changed or missing file had added is
taken back from its stored counts, so its old text isn't needed any more. Totals and list
are published together, so a stopped run changes nothing and a repeated one finds nothing
to do.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.functions.text import repair_utf8, tokens_of
from lextally.operators.counts import merge_counts, word_count_by
from lextally.sinks.versioned import VersionedTable

_FILE = ["path", "modified", "size"]


def _file_columns() -> list:
    names = ("file_path", "file_modification_time", "file_size")
    return [F.col(f"_metadata.{name}").alias(alias) for name, alias in zip(names, _FILE)]


def _files_in(spark: SparkSession, root: str) -> DataFrame:
    """The readable files below ``root`` as they are now; no content is read."""
    return spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(*_file_columns())


def refresh_folder_counts(spark: SparkSession, root: str, table: VersionedTable) -> int:
    """Bring ``table`` (``word``, ``cnt``) up to the files that folder ``root`` holds now, its
    subfolders included and hidden names left out, and return its current version.

    A file counts as changed when its modification time or size has. Every file's own counts
    are kept beside the table, in a folder for each run; only folders of runs that read a
    changed or missing file are looked into. Words that no file holds any more are dropped."""
    version, parts = table.current_version(), f"{table.root}/file_counts"
    now = _files_in(spark, root)
    if version is None:
        known = spark.createDataFrame([], "path STRING, modified TIMESTAMP, size BIGINT, run STRING")
    else:
        known = table.read_log(version)
    gone, new = known.join(now, _FILE, "left_anti"), now.join(known, _FILE, "left_anti")
    names = [r.path for r in new.select("path").collect()]
    runs = [r.run for r in gone.select("run").distinct().collect()]
    if version is not None and not names and not runs:
        return version

    run = uuid.uuid4().hex
    lines = spark.read.option("recursiveFileLookup", "true").text(root).select("value", *_file_columns())
    if version is not None:  # else all files are new
        lines = lines.where(F.col("path").isin(names))
    words = word_count_by(lines, _FILE, tokens=tokens_of(repair_utf8("value")))
    # A file that changed since it was listed is left to the next run.
    words.join(new, _FILE, "left_semi").write.parquet(f"{parts}/run={run}")
    counts = spark.read.schema(words.schema).parquet(f"{parts}/run={run}")

    totals = [counts]
    if version is not None:
        totals.append(table.read(version))
    if runs:
        stored = spark.read.schema("path STRING, word STRING, cnt BIGINT, run STRING").parquet(parts)
        back = stored.where(F.col("run").isin(runs)).join(gone, ["path", "run"], "left_semi")
        totals.append(back.withColumn("cnt", -F.col("cnt")))
    log = known.join(now, _FILE, "left_semi").unionByName(new.withColumn("run", F.lit(run)))
    return table.commit(merge_counts(*totals).where("cnt != 0"), log, expected=version)
