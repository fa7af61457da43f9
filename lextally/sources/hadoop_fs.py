"""Small metadata operations on the cluster's file system.

These run on the Spark driver through the Hadoop ``FileSystem`` of the
session, so they work for any scheme Spark can read (local, HDFS, object
stores). They touch names and tiny marker files only, never data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of folder ``path`` (empty if absent)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def create_exclusive(spark: SparkSession, path: str, content: str) -> bool:
    """Publish the small file ``path`` holding ``content``; return False if
    it already exists.

    The content is written to a hidden temporary file first and then
    renamed into place, so the file appears whole or not at all, even if
    the writer is interrupted. On HDFS the rename fails when ``path``
    exists, so exactly one of several racing writers succeeds; on other
    file systems the existence check before the rename is the guard."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p):
        return False
    return bool(fs.rename(tmp, p))


def read_small(spark: SparkSession, path: str) -> str:
    """Content of a small marker file as text."""
    fs, p = _fs_and_path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_visible_files(spark: SparkSession, root: str, recursive: bool = True) -> list[str]:
    """URIs of the files under folder ``root`` (its subfolders too when
    ``recursive``), skipping any name below ``root`` that starts with ``_``
    or ``.``, as Spark's file sources do. Empty files are included (file
    scans leave them out)."""
    fs, p = _fs_and_path(spark, root)
    out = []
    pending = [p]
    while pending:
        for status in fs.listStatus(pending.pop()):
            name = str(status.getPath().getName())
            if name.startswith(("_", ".")):
                continue
            if status.isDirectory():
                if recursive:
                    pending.append(status.getPath())
            else:
                out.append(str(status.getPath().toString()))
    return sorted(out)


# Characters that make a path a glob pattern.
GLOB_CHARS = "*?[]{}"


def is_glob(path: str) -> bool:
    return any(c in path for c in GLOB_CHARS)


def glob_visible(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matched by the glob ``pattern`` whose own names do not start
    with ``_`` or ``.``, as an input glob of a text job selects them; glob
    characters inside matched names are escaped so that the paths can be
    passed on as they are. Raises FileNotFoundError when nothing matches."""
    fs, p = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(p)
    matched = []
    for status in statuses or []:
        path = status.getPath()
        if str(path.getName()).startswith(("_", ".")):
            continue
        text = str(path.toString())
        matched.append("".join("\\" + c if c in GLOB_CHARS else c for c in text))
    if not matched:
        raise FileNotFoundError(f"input pattern {pattern} matches no readable path")
    return matched
