"""Running sums and previous rows over a whole table in sorted order.

A window over the whole table, or over a key that many rows share, puts all those rows into one
task.  Here the table is cut into ranges of the sort order, each task works inside its range, and
what the earlier ranges add comes from one summary row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.session import checkpoint_root


def cut_into_ranges(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``_range``, a number that rises with the sort order.

    The rows are checkpointed, so that all readers see the same ranges.  Without an explicit
    count, adaptive execution sizes the ranges; it only merges adjacent ones.
    """
    checkpoint_root(df.sparkSession)
    by_range = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    return by_range.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def sums_before(df: DataFrame, order: Sequence[str], sums: Sequence[str], partitions: int | None = None) -> DataFrame:
    """``df`` with ``<c>_before`` for each of ``sums``, all whole numbers: its total over all rows that sort earlier.

    Rows that are equal in ``order`` do not count for each other.
    """
    ranged = cut_into_ranges(df, order, partitions)
    # One row per range.
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sums])
    up_to = totals.select("_range", *[F.coalesce(F.sum(c).over(Window.orderBy("_range")), F.lit(0)).alias(f"_{c}") for c in sums])
    # Equal rows share a range and a sum, so what remains of the total are the earlier rows.
    rest = Window.partitionBy("_range").orderBy(*[F.desc(c) for c in order])
    within = ranged.select("*", *[F.coalesce(F.sum(c).over(rest), F.lit(0)).alias(f"{c}_before") for c in sums])
    joined = within.join(F.broadcast(up_to), "_range")
    return joined.select(*df.columns, *[(F.col(f"_{c}") - F.col(f"{c}_before")).alias(f"{c}_before") for c in sums])


def with_previous(df: DataFrame, order: Sequence[str], value: Column, name: str, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name``: the ``value`` of the row that sorts just before, null for the first.

    No two rows may be equal in ``order``, and ``value`` is never null.
    """
    ranged = cut_into_ranges(df.withColumn("_value", value), order, partitions)
    last = ranged.groupBy("_range").agg(F.max_by("_value", F.struct(*order)).alias("_last"))
    carried = last.select("_range", F.lag("_last").over(Window.orderBy("_range")).alias("_carried"))
    inside = F.lag("_value").over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn(name, inside).join(F.broadcast(carried), "_range").select(*df.columns, F.coalesce(name, "_carried").alias(name))
