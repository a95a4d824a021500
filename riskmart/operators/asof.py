"""As-of lookup: for each probe row, the latest reference row of the same key at or before
the probe's time.

A per-key window would put all rows of a hot key into one task.  Instead probes and
references are stacked and range-partitioned on (key, time, kind, tiebreak), which splits even
a single hot key across many tasks.  Inside each range a running maximum carries the latest
reference seen so far; a key that continues from earlier ranges takes a carry-in computed
from one summary row per range (as many rows as partitions, so broadcasting it is safe).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.session import checkpoint_root


def asof_latest(
    probes: DataFrame,
    refs: DataFrame,
    key: str,
    time: str,
    ref_tiebreak: str,
    ref_cols: Sequence[str],
    probe_cols: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """``probes`` with ``ref_cols`` of the latest ``refs`` row having the same ``key`` and
    ``time`` <= the probe's ``time`` (ties to the larger ``ref_tiebreak``).

    Probes with a NULL key or time get NULL reference columns; references with a NULL key or
    time are never chosen.  ``ref_tiebreak`` must be non-null in ``refs``.
    """
    payload = F.struct(*[F.col(c) for c in ref_cols])
    # A reference at exactly the probe's time counts, so references sort first (kind 0).
    r = refs.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(ref_tiebreak).cast("decimal(38,0)").alias("_tb"), payload.alias("_ref"),
        F.lit(None).cast(_probe_struct(probes, probe_cols)).alias("_probe"),
    )
    p_ok = probes.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    p = p_ok.select(
        F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("decimal(38,0)").alias("_tb"), F.lit(None).cast(refs.select(payload.alias("x")).schema["x"].dataType).alias("_ref"),
        F.struct(*[F.col(c) for c in probe_cols]).alias("_probe"),
    )
    stacked = r.unionByName(p)
    # Materialized once: the scan and the carry-in summary must see the same ranges.  Without
    # an explicit count, adaptive execution sizes the ranges, merging only adjacent ones.
    checkpoint_root(probes.sparkSession)
    order = ["_k", "_t", "_kind", "_tb"]
    by_range = stacked.repartitionByRange(partitions, *order) if partitions else stacked.repartitionByRange(*order)
    ranged = by_range.withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    # Latest reference so far inside the range, as a struct that orders by (key, time, tiebreak).
    ref_key = F.when(F.col("_kind") == 0, F.struct("_k", "_t", "_tb", "_ref"))
    in_range = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.withColumn("_seen", F.max(ref_key).over(in_range))
    # Carry-in: the latest reference before each range, from one summary row per range.
    summary = ranged.groupBy("_range").agg(F.max(ref_key).alias("_last"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("_range", F.max("_last").over(before).alias("_carry"))
    out = scanned.where(F.col("_kind") == 1).join(F.broadcast(carry), "_range", "left")
    seen = F.when(F.col("_seen._k") == F.col("_k"), F.col("_seen"))
    carried = F.when(F.col("_carry._k") == F.col("_k"), F.col("_carry"))
    best = F.coalesce(seen, carried)
    matched = out.select(
        *[F.col("_probe")[c].alias(c) for c in probe_cols],
        *[best["_ref"][c].alias(c) for c in ref_cols],
    )
    missing = probes.where(F.col(key).isNull() | F.col(time).isNull()).select(
        *probe_cols, *[F.lit(None).cast(refs.schema[c].dataType).alias(c) for c in ref_cols]
    )
    return matched.unionByName(missing)


def _probe_struct(probes: DataFrame, cols: Sequence[str]):
    return probes.select(F.struct(*[F.col(c) for c in cols]).alias("x")).schema["x"].dataType
