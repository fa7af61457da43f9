"""Mixing sources to target weights by capped water-filling.

Every source gets a share of a word budget by weight, but no more than a fixed
number of epochs of what it holds. What a full source can't take flows to the
others in proportion to their weights until nobody is above its cap. Documents
are then repeated whole, and a seeded order decides which of them are taken once
more, so that each source's words meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lextally.llm.staging import free_name, stored
from lextally.llm.text import count_words
from lextally.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
_SLICES = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_epochs: float = MAX_EPOCHS, share: float = 1.0
) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words, DOUBLE) from one row per
    source. Sources in code point order, null last, get ``weights`` in turn; the
    budget is ``share`` of all sizes.

    With sources ordered by cap over weight, the first i are full at the level
    (budget - their caps) / (weight of the rest). That level rises while sources
    fill up and falls after, so its maximum is the water level."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    filled = (
        sizes.withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full", F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, 0)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max((F.col("budget") - F.col("full")) / F.col("open")).over(everything))
    )
    target = F.least("cap", F.col("level") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def _version() -> Column:
    return F.xxhash64("text", "source")


def mix_documents(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words of the
    document in the mix, repeats counted) for every row of ``docs`` (``doc_id``,
    ``text``, ``source``; other columns are ignored).

    Each document is taken ``floor(target / source_size)`` times. The words still
    missing come from the source's documents in an order drawn from ``seed``, whole
    until the last one, of which only a part is taken. So a source's taken words
    equal its rounded target, and reruns agree. The order is cut into 4096 slices:
    only the slice where the target is met is sorted, never a whole source.

    A null text has size 0 and is taken 0 times; null is a source of its own.
    Repeated rows are separate documents. An empty table gives no rows."""
    return _taken(docs, weights, max_epochs, share, seed).drop("version")


def _taken(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    share: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """:func:`mix_documents` with ``version``, which tells apart rows that have the same
    ``doc_id`` or none."""
    # Rows without an id are ordered by their version, or they would all meet in one slice.
    order = F.xxhash64(F.coalesce("doc_id", "version"), F.lit(seed))
    sized = docs.select("doc_id", "source", "text", _version().alias("version")).select(
        "doc_id", "version", "source", count_words("text").alias("size"), F.pmod(order, F.lit(_SLICES)).alias("slice")
    )
    sized = stored(sized, "mixing-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    need = F.round("target").cast("bigint")
    targets = source_targets(sizes, weights, max_epochs, share).select(
        "*",
        F.coalesce(F.floor(need / F.col("source_size")), F.lit(0)).alias("epochs"),
        F.coalesce(F.pmod(need, F.nullif("source_size", F.lit(0))), F.lit(0)).alias("missing"),
    )
    targets = stored(targets, "mixing-targets")

    so_far = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        slices.withColumn("before", F.sum("words").over(so_far) - F.col("words"))
        .alias("s")
        .join(targets.alias("t"), F.expr("s.source <=> t.source"))
        .where("before <= missing AND missing < before + words")
        .select("s.source", "slice", "before")
    )
    plan = (
        targets.alias("t")
        .join(cuts.alias("c"), F.expr("t.source <=> c.source"), "left")
        .select("t.*", F.col("slice").alias("cut"), "before")
    )
    plan = stored(plan, "mixing-plan")
    placed = sized.alias("d").join(plan.alias("p"), F.expr("d.source <=> p.source")).select("d.*", *[
        f"p.{c}" for c in ("source_size", "target", "epochs", "missing", "cut", "before")
    ])
    columns = ["doc_id", "version", "size", "source_size", "target"]
    whole = F.col("epochs") * F.col("size")
    away = placed.where("cut IS NULL OR slice != cut").select(
        *columns, (whole + F.when(F.col("slice") < F.col("cut"), F.col("size")).otherwise(0)).alias("taken")
    )
    in_slice = Window.partitionBy("source").orderBy(order, "doc_id", "size", "version")
    earlier = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("missing") - F.col("before") - earlier))
    at_cut = placed.where("slice = cut").select(*columns, (whole + part).alias("taken"))
    return away.unionByName(at_cut)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as :func:`mix_documents`
    takes it. A document taken in part counts as taken when half of it is. Rows
    without words are in no mix."""
    row, times = free_name(docs, "row"), free_name(docs, "times")
    copies = _taken(docs, **options).select(
        F.struct("doc_id", "version").alias(row),
        F.round(F.col("taken") / F.nullif("size", F.lit(0))).cast("int").alias(times),
    )
    copies = copies.where(F.col(times) > 0).groupBy(row).agg(F.max(times).alias(times))
    named = docs.withColumn(row, F.struct("doc_id", _version().alias("version")))
    repeated = named.join(copies, row).select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(times))
    return repeated.select(*docs.columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_documents(read_table(spark, tables_dir, "documents"))
