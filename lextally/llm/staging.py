"""Intermediate tables of the jobs in this package.

A job that reads a result more than once writes it to the shared work folder
first: the rows are computed once, and a lost executor costs only its own tasks.

Group totals that are joined back to the rows they came from are stored too. Taken
straight from the aggregation, they would keep its partitioning, and all rows of a large
group would have to meet in one task. Read from a table, both sides of the join are
shuffled, so adaptive execution can split a large group over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lextally.session import new_work_dir


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under a new name in the work folder, and reread."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
