"""Running sums over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def running_sums(df: DataFrame, group: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Add ``<value>_before`` for every value: its sum over the rows of the same group that
    stand earlier in ``order``. Without a group, the whole table is one.

    The rows are range-partitioned by group and order, so a group may take many tasks. Each
    range sums its own rows; what stands before it comes from one row per range and group.
    Group columns must not be null. The order should be total, else equal rows may swap.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(parts, *group, *order).withColumn("__range", F.spark_partition_id()))
    keys = ["__range", *group]
    earlier = Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*keys).agg(*(F.sum(v).alias(v) for v in values))
    totals = totals.select(*keys, *(F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"__{v}") for v in values))
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select("*", *(F.coalesce(F.sum(v).over(own), F.lit(0)).alias(f"{v}_before") for v in values))
    sums = {f"{v}_before": F.col(f"{v}_before") + F.col(f"__{v}") for v in values}
    return local.join(totals, keys).withColumns(sums).drop("__range", *(f"__{v}" for v in values))
