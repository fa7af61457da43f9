"""Word counts as a Hadoop sequence file of (Text, IntWritable) records.

PySpark has no DataFrame writer for sequence files, so the sorted counts
are handed to the RDD API at the very end and written with the new Hadoop
output format, naming the key and value classes explicitly: that keeps the
record types fixed (an empty result writes no records and still succeeds)
instead of inferring them from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lextally.sinks.text import lay_out_counts
from lextally.sources.hadoop_fs import exists

_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
_TEXT = "org.apache.hadoop.io.Text"
_INT = "org.apache.hadoop.io.IntWritable"
_INT_MAX = 2**31 - 1
_CODECS = {
    "gzip": "org.apache.hadoop.io.compress.GzipCodec",
    "bzip2": "org.apache.hadoop.io.compress.BZip2Codec",
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
}


def checked_int32(df: DataFrame, col: str = "cnt") -> DataFrame:
    """Fail the job when a count does not fit a signed 32-bit integer."""
    c = F.col(col)
    bad = (c > _INT_MAX) | (c < -(2**31))
    return df.withColumn(
        col,
        F.when(bad, F.raise_error(F.concat(F.lit("count does not fit 32 bits: "), c.cast("string")))).otherwise(c),
    )


def write_sequence_records(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write ``word``, ``cnt`` as (Text, IntWritable) records, in the order of ``df``,
    into the new folder ``path``; refuse an existing target. ``compression`` compresses
    blocks of records."""
    if exists(df.sparkSession, path):
        raise FileExistsError(f"output folder {path} already exists")
    if compression is not None and compression not in _CODECS:
        raise ValueError(f"compression must be one of {tuple(_CODECS)}")
    conf = {"mapreduce.output.fileoutputformat.compress": str(compression is not None).lower()}
    if compression is not None:
        conf["mapreduce.output.fileoutputformat.compress.type"] = "BLOCK"
        conf["mapreduce.output.fileoutputformat.compress.codec"] = _CODECS[compression]
    pairs = df.select("word", "cnt").rdd.map(lambda r: (r[0], int(r[1])))
    pairs.saveAsNewAPIHadoopFile(path, _OUTPUT_FORMAT, keyClass=_TEXT, valueClass=_INT, conf=conf)


def write_sequence_counts(df: DataFrame, path: str, shards: int | None = 1, compression: str | None = None) -> None:
    """Write ``word``, ``cnt`` as (Text, IntWritable) records sorted by word
    into the new folder ``path``; refuse an existing target."""
    laid = lay_out_counts(checked_int32(df.select("word", "cnt")), shards)
    write_sequence_records(laid, path, compression)


def read_sequence_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read (Text, IntWritable) records back as ``word``, ``cnt`` (BIGINT)."""
    rdd = spark.sparkContext.sequenceFile(path, _TEXT, _INT)
    return spark.createDataFrame(rdd, "word STRING, cnt BIGINT")
