"""Dense positions over a whole table without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Most rows that :func:`first_rows` lets one task hold.
TOP_ROWS = 1_000_000


def global_rank(df: DataFrame, order: list[Column], out: str, start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the row's position in ``order`` (``start``-based, dense, no gaps).

    The table is range-partitioned on the order, each range is numbered on its own,
    and each range's offset comes from a running total over the per-range counts (one
    row per range, broadcast back). No step holds more than one range in one task, so
    this scales where ``row_number()`` over an unpartitioned window would not: the one
    global running sum is over the per-range counts, one row per range. The order must
    be total (ties broken by a unique column) for the result to be stable.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Range bounds are sampled anew whenever a plan runs, so the rows are written with
    # their range: counts and positions must come from one and the same partitioning.
    ranged = cut_lineage(df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id()))
    local = ranged.withColumn("__local", F.row_number().over(Window.partitionBy("__range").orderBy(*order)))
    counts = local.groupBy("__range").agg(F.max("__local").alias("__n"))
    offsets = counts.select(
        "__range",
        (F.sum("__n").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    ranked = local.join(F.broadcast(offsets), "__range")
    ranked = ranked.withColumn(out, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local") + F.lit(start - 1)).cast("long"))
    return ranked.drop("__range", "__local", "__offset")


def first_rows(df: DataFrame, order: list[str], limit: int) -> DataFrame:
    """The first ``limit`` rows in ``order``, which must be total. Limits that one task can't
    hold are cut by position."""
    if limit <= TOP_ROWS:
        return df.orderBy(*order).limit(limit)
    return global_rank(df, [F.col(c) for c in order], "__place").filter(F.col("__place") <= limit).drop("__place")
