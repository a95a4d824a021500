"""Reproducible shuffle of a table into shards by a Feistel permutation of row numbers.

Rows are numbered 0 to n-1 in the order of ``doc_id``.  A Feistel network over the pairs
(left, right) with left < a and right < b, a * b just over n, permutes the numbers; a number
that leaves the range walks on along its cycle until it is back.  Position p of the shuffled
table lies in shard ``p mod shards`` at slot ``p div shards``, so shard sizes differ by one row
at most and a loader computes where any row lies, or which row lies at a slot, without a lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.texts import stored, work_folder

ROUNDS = 6


def numbered(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``df`` with ``row_number`` from 0 in the given order, and the number of rows.

    Ranges of the order are sorted side by side and offset by the sizes of those before; equal
    keys may fall in several ranges, so no key's rows meet in one task.  Rows that are equal in
    all of ``order`` are numbered in reading order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(
        df.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(parts, *order, "_tie")
        .sortWithinPartitions(*order, "_tie")
        .drop("_tie")
        .withColumn("_at", F.monotonically_increasing_id()),
        work_folder(spark, "numbered"),
    ).withColumn("_range", F.shiftright("_at", 33))
    sizes = rows.groupBy("_range").count()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    total = sizes.agg(F.sum("count")).first()[0] or 0
    # One row for each range: as many as there are shuffle partitions.
    out = rows.join(F.broadcast(offsets), "_range")
    return out.withColumn("row_number", F.col("_offset") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_range", "_at", "_offset"), total


def _sides(n: int) -> tuple[int, int]:
    a = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return a, max(1, -(-n // a))


def _div(x: Column, by: int) -> Column:
    return F.call_function("div", x, F.lit(by)).cast("long")


def _once(x: Column, n: int, seed: int, back: bool) -> Column:
    a, b = _sides(n)
    left, right = _div(x, b), x % b
    for r in reversed(range(ROUNDS)) if back else range(ROUNDS):
        salt = F.lit(seed * ROUNDS + r)
        if r % 2 == 0:
            by = F.pmod(F.xxhash64(salt, right), F.lit(a))
            left = (left + (a - by if back else by)) % a
        else:
            by = F.pmod(F.xxhash64(salt, left), F.lit(b))
            right = (right + (b - by if back else by)) % b
    return left * b + right


def permuted(number: Column, n: int, seed: int = 0, back: bool = False) -> Column:
    """The position of row ``number`` among ``n`` after the shuffle, or with ``back`` the reverse.

    At most a - 1 numbers lie outside the range, so a walk takes no more than that many steps;
    only the few numbers that leave the range (one in about sqrt(n)) walk at all.
    """
    a, b = _sides(n)
    first = _once(number, n, seed, back)
    outside = a * b - n
    if outside == 0:
        return first
    walk = F.aggregate(F.sequence(F.lit(1), F.lit(outside)), first, lambda at, _: F.when(at < n, at).otherwise(_once(at, n, seed, back)))
    return F.when(first < n, first).otherwise(walk)


def shuffled_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard of every row.

    ``size`` is the text's UTF-8 bytes plus 8; a null text has none.  Rows with equal or null
    ``doc_id`` are rows of their own, ordered by size and checksum (nulls first).  An empty
    table gives an empty result.  ``grown_shard`` is null: with another number of shards all
    rows are dealt anew.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    narrow = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows, n = numbered(narrow, ["doc_id", "size", "text_crc32"])
    at = permuted(F.col("row_number"), n, seed)
    return rows.withColumn("_position", at).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
        (F.col("_position") % shards).cast("int").alias("shard"),
        _div(F.col("_position"), shards).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
