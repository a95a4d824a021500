"""Pick one row per key without a global sort.

Each chooser is a single ``groupBy`` with a ``min``/``max`` of a struct whose leading fields
are the ordering: Spark aggregates it partially on the map side, so a hot key costs one
partial row per task, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str], largest: bool) -> DataFrame:
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols])
    agg = F.max(packed) if largest else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("_pick")).select(*keys, *[F.col("_pick")[c].alias(c) for c in cols])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the smallest ``order`` (NULLs sort first in a min)."""
    return _pick(df, keys, order, cols, largest=False)


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column], cols: Sequence[str]) -> DataFrame:
    """Per key, the row with the largest ``order``."""
    return _pick(df, keys, order, cols, largest=True)


def first_in_file_order(df: DataFrame, keys: Sequence[str], cols: Sequence[str], position: str = "_position") -> DataFrame:
    """Per key, the earliest row by source file position (see ``sources.read_table``)."""
    return first_by(df, keys, [F.col(position)], cols)


def join_matching_nulls(df: DataFrame, other: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join on ``key`` where a missing key also matches a missing key, the way data-frame
    libraries merge; ordinary joins never match NULL to NULL.  The result keeps one ``key``."""
    right = other.withColumnRenamed(key, "_other_key")
    return df.join(right, df[key].eqNullSafe(right["_other_key"]), how).drop("_other_key")
