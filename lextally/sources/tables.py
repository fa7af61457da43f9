"""Reading the input tables of a workload folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Session setting: partitions to deal a table's rows to before tokenizing them. Unset
#: or 0, scans keep their own splits. It pays only for a table stored in fewer row
#: groups than there are cores.
INPUT_PARTITIONS = "lextally.inputPartitions"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_table_spread(spark: SparkSession, tables_dir: str, name: str, *cols: str) -> DataFrame:
    """Columns ``cols`` of table ``name``, dealt to as many partitions as the session
    asks for with :data:`INPUT_PARTITIONS`.

    Rows are placed by a hash of their file and row position in it: plain column values,
    so the placement is deterministic without the local sort that a round-robin
    repartition needs, and no key, however frequent, can pile rows into one partition."""
    table = read_table(spark, tables_dir, name)
    partitions = int(spark.conf.get(INPUT_PARTITIONS, "0"))
    if not partitions:
        return table.select(*cols)
    keyed = table.select(
        *cols,
        F.col("_metadata.file_path").alias("_spread_file"),
        F.col("_metadata.row_index").alias("_spread_row"),
    )
    return keyed.repartition(partitions, "_spread_file", "_spread_row").drop("_spread_file", "_spread_row")
