"""Exact percentile rank over a whole table, without a single-partition window.

rank(v) = (rows with a smaller value + (rows with an equal value + 1) / 2) / rows with a value,
rounded half-even to ``digits`` decimals with integer arithmetic, so the result is the exact
rational rounded once.

Plan: a value histogram (one partial aggregate), range-partitioned by value; per-range totals
(one row per range) give each range's offset; a running sum inside each range gives the rows
below within it.  Only the per-range totals -- as many rows as shuffle partitions -- are
broadcast.

A rank rises with its value and has few digits (eleven ranks at one digit), so the rows take it from
the lowest value of every rank, written as conditions: no join, and no key that many rows share.

The range-partitioned histogram feeds two branches (offsets and running sums), so it is
checkpointed once to the shared checkpoint folder: both branches then see the same range of
every value, whatever order an upstream shuffle delivered rows in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.session import checkpoint_root


def _half_even_ratio(num: Column, den: Column, digits: int) -> Column:
    """round_half_even(num / den, digits) for non-negative integers num, den > 0."""
    scaled = num * F.lit(10**digits)
    q = F.floor(scaled / den).cast("bigint")
    rem2 = (scaled - q * den) * 2
    up = (rem2 > den) | ((rem2 == den) & (q % 2 == 1))
    return (q + F.when(up, 1).otherwise(0)) / F.lit(float(10**digits))


def value_ranks(df: DataFrame, value: str, digits: int = 1, partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``value``: (value, pct_rank)."""
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_ties"))
    checkpoint_root(df.sparkSession)
    # Without an explicit count, adaptive execution sizes the ranges; it only merges adjacent
    # ranges, so they stay in value order.
    by_range = hist.repartitionByRange(partitions, value) if partitions else hist.repartitionByRange(value)
    ranged = by_range.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    totals = ranged.groupBy("_range").agg(F.sum("_ties").alias("_range_rows"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_range_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_range_rows").over(Window.partitionBy(F.lit(0))).alias("_rows"),
    )
    within = ranged.withColumn(
        "_below_in_range",
        F.coalesce(
            F.sum("_ties").over(Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    )
    ranked = within.join(F.broadcast(offsets), "_range")
    below = F.col("_offset") + F.col("_below_in_range")
    # (below + (ties + 1) / 2) / rows  ==  (2 * below + ties + 1) / (2 * rows)
    pct = _half_even_ratio(below * 2 + F.col("_ties") + 1, F.col("_rows") * 2, digits)
    return ranked.select(value, pct.alias("pct_rank"))


def percentile_rank(df: DataFrame, value: str, out: str, digits: int = 1) -> DataFrame:
    """``df`` with ``out`` = exact percentile rank of ``value`` (NULL value gives NULL)."""
    # At most 10 ** digits + 1 rows.
    lowest = value_ranks(df, value, digits).groupBy("pct_rank").agg(F.min(value).alias("lowest")).collect()
    rank = F.when(F.lit(False), F.lit(0.0))
    for cut in sorted(lowest, key=lambda r: r["pct_rank"], reverse=True):
        rank = rank.when(F.col(value) >= F.lit(cut["lowest"]), F.lit(cut["pct_rank"]))
    return df.withColumn(out, rank)
