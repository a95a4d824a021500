"""Data-quality audits over the raw landing tables.

Each audit is one aggregation pass per table; per-table results are stacked with unions, never
combined with cross joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.functions import json as J
from riskmart.functions.parsing import (
    integer_text,
    read_comma_number,
    read_date,
    read_integer,
    read_number,
    read_timestamp,
)
from riskmart.plans.validation import order_value
from riskmart.sources.tables import read_table

RAW_TABLES = [
    "eshop_orders", "order_goods", "credit_bonuses", "shop_histories", "points_changes", "validator_runs",
    "validator_results", "eshops", "debit_cards", "card_trn_totals", "account_balances", "credit_cards",
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_duplicates(name: str, df: DataFrame) -> DataFrame:
    """rows, distinct rows (all columns, NULL equal to NULL) and repeated first-column values.

    One chain per table: rows grouped by a digest of all columns, those groups by the first
    column, then a single total.  Only the first column and the digest are shuffled, not the long
    texts of a row.  Both groupings aggregate partially before their shuffle, so a first-column
    value held by a large share of the rows is summed per task, not gathered in one.
    """
    first = df.columns[0]
    # The JSON text names each present column, so NULL, empty text and shifted values differ.
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    groups = df.select(first, digest.alias("_row")).groupBy(first, "_row").agg(F.count(F.lit(1)).alias("_n"))
    per_key = groups.groupBy(first).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(F.col(first).isNotNull() & (F.col("_rows") > 1)).alias("repeated_keys"),
    )


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([table_duplicates(n, df) for n, df in tables.items()])


def _present(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c.cast("string")) != "")


def reference_counts(relation: str, refs: DataFrame, ref: Column, targets: DataFrame, target: Column, ref_value: Column | None = None) -> DataFrame:
    """refs = referring rows with a present reference; orphans = those matching no target.

    ``ref_value`` is the join value of the reference (NULL counts as an orphan).
    """
    value = ref if ref_value is None else ref_value
    r = refs.where(_present(ref)).select(value.alias("_v"))
    t = targets.select(target.alias("_v")).where(F.col("_v").isNotNull()).distinct().withColumn("_hit", F.lit(True))
    return r.join(t, "_v", "left").agg(
        F.lit(relation).alias("relation"), F.count(F.lit(1)).alias("refs"), F.count_if(F.col("_hit").isNull()).alias("orphans")
    )


def orphan_references(t: dict[str, DataFrame]) -> DataFrame:
    cards = t["debit_cards"].select("CARD_NUM").unionByName(t["credit_cards"].select("CARD_NUM"))
    parts = [
        reference_counts("goods_order", t["order_goods"], F.col("order_id"), t["eshop_orders"], F.col("id")),
        reference_counts("result_run", t["validator_results"], F.col("validator_set_result_id"), t["validator_runs"], F.col("id")),
        reference_counts("run_order", t["validator_runs"], F.col("order_id"), t["eshop_orders"], F.col("id").cast("decimal(38,10)"),
                         ref_value=order_value(F.col("order_id"))),
        reference_counts("order_shop", t["eshop_orders"], F.col("eshop_id"), t["eshops"], F.col("id")),
        reference_counts("order_scores", t["eshop_orders"], F.col("customer_id"), t["credit_bonuses"], F.col("customer_id")),
        reference_counts("trn_card", t["card_trn_totals"], F.col("CARD_NUM"), cards, F.col("CARD_NUM")),
    ]
    return _union(parts)


# (table, column, reading): every listed column and the reading its values must pass.
TYPED_COLUMNS = [
    ("eshop_orders", "created_at", "timestamp"),
    ("eshop_orders", "due_date", "date"),
    ("eshop_orders", "payment_date", "date"),
    ("eshop_orders", "total_price", "decimal"),
    ("credit_bonuses", "credit_result", "json"),
    ("credit_bonuses", "fraud_result", "json"),
    ("shop_histories", "data", "json"),
    ("validator_results", "computed_attrs", "json"),
    ("card_trn_totals", "TRN_AMT", "comma_number"),
    ("card_trn_totals", "TRN_COUNT", "integer"),
    ("account_balances", "CA_BAL", "comma_number"),
    ("debit_cards", "CARD_EXPIRY_DATE", "date"),
]
READINGS = {
    "timestamp": read_timestamp,
    "date": read_date,
    "decimal": read_number,
    "json": lambda c: F.when(J.is_json_container(c) & ~c.rlike(r"^\s|\s$"), F.lit(1)),
    "comma_number": read_comma_number,
    "integer": read_integer,
}


def parse_failure_audit(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for table in dict.fromkeys(t for t, _, _ in TYPED_COLUMNS):
        cols = [(c, r) for t, c, r in TYPED_COLUMNS if t == table]
        df = tables[table]
        aggs = []
        for c, reading in cols:
            v = F.col(c)
            aggs += [F.count(v).alias(f"{c}__present"), F.count_if(v.isNotNull() & READINGS[reading](v).isNull()).alias(f"{c}__bad")]
        wide = df.agg(*aggs)
        stack = ", ".join(f"'{c}', `{c}__present`, `{c}__bad`" for c, _ in cols)
        frames.append(wide.selectExpr(f"'{table}' as table_name", f"stack({len(cols)}, {stack}) as (column_name, present, unreadable)"))
    return _union(frames)


def debit_extract_audit(debit: DataFrame, trn: DataFrame, balances: DataFrame) -> DataFrame:
    """One row: three aggregation passes (card rows, transaction rows, balance rows) whose
    one-row results are stacked and folded, never cross-joined."""
    accounts = balances.select(integer_text("SRC_ID").alias("PRIMARY_ACCOUNT")).where(F.col("PRIMARY_ACCOUNT").isNotNull()).distinct().withColumn("_bal", F.lit(True))
    trn_cards = trn.select("CARD_NUM").where(F.col("CARD_NUM").isNotNull()).distinct().withColumn("_trn", F.lit(True))
    rows = debit.select("CARD_NUM", "UNI_PT_KEY", "CIF", "PRIMARY_ACCOUNT").join(accounts, "PRIMARY_ACCOUNT", "left").join(trn_cards, "CARD_NUM", "left")
    names = ["card_rows", "cards", "parties", "cifs", "balance_matched", "balance_unmatched", "trn_matched", "bad_amounts", "bad_balances"]

    def metrics(df: DataFrame, **aggs) -> DataFrame:
        return df.agg(*[a.cast("bigint").alias(n) for n, a in aggs.items()]).select(
            *[F.lit(None).cast("bigint").alias(n) if n not in aggs else F.col(n) for n in names]
        )

    card_side = metrics(
        rows,
        card_rows=F.count(F.lit(1)), cards=F.count_distinct("CARD_NUM"), parties=F.count_distinct("UNI_PT_KEY"),
        cifs=F.count_distinct("CIF"), balance_matched=F.count_if(F.col("_bal").isNotNull()),
        balance_unmatched=F.count_if(F.col("_bal").isNull()), trn_matched=F.count_if(F.col("_trn").isNotNull()),
    )
    trn_side = metrics(trn, bad_amounts=F.count_if(F.col("TRN_AMT").isNotNull() & read_comma_number("TRN_AMT").isNull()))
    bal_side = metrics(balances, bad_balances=F.count_if(F.col("CA_BAL").isNotNull() & read_comma_number("CA_BAL").isNull()))
    return _union([card_side, trn_side, bal_side]).agg(*[F.max(n).alias(n) for n in names])


def flag_coverage(df: DataFrame, flags: list[str]) -> DataFrame:
    """One row: how many rows carry each '1'/'0' (or 1/0) flag set, in one pass."""
    return df.agg(*[F.count_if(F.col(f).cast("int") == 1).alias(f) for f in flags])


def approx_card_cardinality(debit: DataFrame, credit: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog sketch estimates (DataSketches).  With 2^16 buckets the relative standard
    error is about 0.4%, so the 2% bound holds at five standard deviations.  Each task keeps
    one compact binary sketch per column; sketches merge in the final aggregate."""
    rows = debit.select("CARD_NUM", "UNI_PT_KEY", "CIF").unionByName(credit.select("CARD_NUM", "UNI_PT_KEY", "CIF"))
    return rows.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double").alias(a)
        for c, a in (("CARD_NUM", "cards"), ("UNI_PT_KEY", "parties"), ("CIF", "cifs"))
    ])


def approx_trn_amount_quantiles(trn: DataFrame, accuracy: int = 10000) -> DataFrame:
    amounts = trn.select("TRN_TP", read_comma_number("TRN_AMT").cast("double").alias("amt")).where(F.col("amt").isNotNull())
    return amounts.groupBy("TRN_TP").agg(
        *[F.percentile_approx("amt", q, accuracy).alias(n) for q, n in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99"))]
    )


# ------------------------------------------------------------------ readers

def _tables(spark: SparkSession, d: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, d, n) for n in names}


def duplicate_row_audit_from(spark, d):
    return duplicate_row_audit(_tables(spark, d, RAW_TABLES))


def orphan_references_from(spark, d):
    return orphan_references(_tables(spark, d, ["order_goods", "eshop_orders", "validator_results", "validator_runs", "eshops", "credit_bonuses", "card_trn_totals", "debit_cards", "credit_cards"]))


def parse_failure_audit_from(spark, d):
    return parse_failure_audit(_tables(spark, d, dict.fromkeys(t for t, _, _ in TYPED_COLUMNS)))


def debit_extract_audit_from(spark, d):
    t = _tables(spark, d, ["debit_cards", "card_trn_totals", "account_balances"])
    return debit_extract_audit(t["debit_cards"], t["card_trn_totals"], t["account_balances"])


def approx_card_cardinality_from(spark, d):
    t = _tables(spark, d, ["debit_cards", "credit_cards"])
    return approx_card_cardinality(t["debit_cards"], t["credit_cards"])


def approx_trn_amount_quantiles_from(spark, d):
    return approx_trn_amount_quantiles(read_table(spark, d, "card_trn_totals"))
