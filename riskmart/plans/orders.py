"""Order-side queries over the pay-later shop landing tables.

Grain conventions: ``eshop_orders`` rows that share an id are identical copies, so an order is
one row per id (``dropDuplicates`` on the id shuffles only the key).  Shop 1 is the operator's
internal test shop and is left out of shop reports.  Timestamps are read as local date-times
(offset suffixes ignored), dates only from 'YYYY-MM-DD'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions import json as J
from riskmart.functions.parsing import read_date, read_money, read_number, read_timestamp
from riskmart.functions.rules import (
    MIGRATION_MARKER,
    PAID,
    customer_type,
    days_past_due,
    dpd_flags,
    fraud_grade,
    is_merchandise,
    order_dpd,
)
from riskmart.operators.asof import asof_latest
from riskmart.operators.choose import last_by
from riskmart.sources.tables import read_table

INTERNAL_SHOP = 1


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id (rows sharing an id are copies)."""
    return orders.dropDuplicates(["id"])


def external_orders(orders: DataFrame) -> DataFrame:
    return distinct_orders(orders).where(F.col("eshop_id").isNotNull() & (F.col("eshop_id") != INTERNAL_SHOP))


def created(orders_col: str = "created_at") -> Column:
    return read_timestamp(F.col(orders_col))


def month_of(ts: Column) -> Column:
    return F.trunc(F.to_date(ts), "month")


# ------------------------------------------------------------------ intake

def order_intake(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid orders, quarantined raw rows with ``failed_column``).

    Valid: created_at reads as a timestamp (fraction up to 6 digits) and total_price as a
    decimal with at most two places.  Identical repeated rows count once.
    """
    rows = distinct_orders(orders)
    ts = read_timestamp(F.col("created_at"), max_fraction_digits=6)
    price = read_money(F.col("total_price"))
    checked = rows.withColumn("_ts", ts).withColumn("_price", price)
    failed = F.concat_ws(
        ",",
        F.when(F.col("_ts").isNull(), F.lit("created_at")),
        F.when(F.col("_price").isNull(), F.lit("total_price")),
    )
    valid = checked.where(F.col("_ts").isNotNull() & F.col("_price").isNotNull()).select(
        F.col("id").alias("order_id"),
        "customer_id",
        "eshop_id",
        "type",
        F.col("_ts").alias("created_at"),
        F.col("_price").alias("total_price"),
        read_date(F.col("due_date")).alias("due_date"),
        read_date(F.col("payment_date")).alias("payment_date"),
        "payment_state",
        "debt_state",
    )
    quarantine = checked.where(F.col("_ts").isNull() | F.col("_price").isNull()).select(
        *orders.columns, failed.alias("failed_column")
    )
    return valid, quarantine


# ------------------------------------------------------------------ order attributes

def order_shop_profile(orders: DataFrame, shops: DataFrame) -> DataFrame:
    """Per order outside the internal shop: customer, customer type and shop name."""
    o = external_orders(orders)
    s = shops.select(F.col("id").alias("eshop_id"), F.col("name").alias("eshop_name"))
    return o.join(s, "eshop_id", "left").select(
        F.col("id").alias("order_ID"),
        F.col("customer_id").alias("cust_ID"),
        "type",
        customer_type(F.col("type")).alias("cust_type"),
        "eshop_id",
        "eshop_name",
    )


def calendar_columns(created_at: Column) -> list[Column]:
    ts = read_timestamp(created_at)
    return [
        F.to_date(ts).alias("created_date"),
        F.year(ts).alias("created_year"),
        F.month(ts).alias("created_month"),
        F.weekofyear(ts).alias("created_week"),
        F.date_format(ts, "EEE").alias("created_day"),
        F.hour(ts).alias("created_hour"),
    ]


def order_calendar(orders: DataFrame) -> DataFrame:
    """Per order: creation date, year, month, ISO week, day name and hour."""
    o = distinct_orders(orders)
    return o.select(F.col("id").alias("order_ID"), "created_at", *calendar_columns(F.col("created_at")))


def shop_history(histories: DataFrame) -> DataFrame:
    """Per customer, the external shop purchase history from documents that carry it."""
    h = histories.where(F.col("data").contains("latest_transaction"))
    doc = J.parse(F.col("data"))
    rows = h.select(
        "customer_id",
        "transaction_count",
        "cashless_count",
        J.number(doc, "$.transaction_history.total_price", "decimal(10,2)").alias("spend"),
        J.iso_date(doc, "$.transaction_history.earliest_transaction").alias("earliest"),
        J.iso_date(doc, "$.transaction_history.latest_transaction").alias("latest"),
    )
    agg = rows.groupBy("customer_id").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("cashless_count").alias("cashless_count"),
        F.sum("spend").cast("decimal(20,2)").alias("total_spending"),
        F.min("earliest").alias("earliest_transaction"),
        F.max("latest").alias("latest_transaction"),
    )
    return agg.withColumn(
        "eshop_cust_type", F.when(F.col("total_spending") > 0, "existing").otherwise("new")
    )


def main_item(goods: DataFrame) -> DataFrame:
    """Per order: merchandise line count, top price, and the dearest line's name and tree."""
    lines = goods.where(is_merchandise(F.col("code"))).select(
        "order_id", "id", "name", "category_tree",
        read_number(F.trim(F.col("total_price")), "decimal(38,0)").alias("price"),
    )
    # Greatest price first, NULL prices last, ties to the lowest id: the minimum of this key.
    rank_key = F.struct(
        F.col("price").isNull().alias("no_price"), (-F.col("price")).alias("neg_price"), F.col("id").alias("id"),
        F.col("name").alias("name"), F.col("category_tree").alias("tree"),
    )
    agg = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("main_items_count"),
        F.max("price").alias("main_item_price"),
        F.min(rank_key).alias("_main"),
    )
    return agg.select(
        "order_id",
        "main_items_count",
        F.col("main_item_price").cast("decimal(38,0)").alias("main_item_price"),
        F.replace(F.col("_main.name"), F.lit(";"), F.lit("|")).alias("main_item_name"),
        F.replace(F.col("_main.tree"), F.lit(";"), F.lit("|")).alias("main_item_category_tree"),
    )


def category_level_columns(tree: Column, prefix: str = "cat_", depth: int = 5) -> list[Column]:
    """Five levels of a '{a,b,...}' tree: level 1 loses '{', the others lose '}'."""
    t = F.replace(tree, F.lit(";"), F.lit("|"))
    out = []
    for k in range(1, depth + 1):
        part = F.split_part(t, F.lit(","), F.lit(k))
        strip = "{" if k == 1 else "}"
        out.append(F.when(tree.isNotNull(), F.replace(part, F.lit(strip), F.lit(""))).alias(f"{prefix}{k}"))
    return out


def category_levels(goods: DataFrame) -> DataFrame:
    """Per order line: the five levels of its category tree."""
    return goods.select("id", "order_id", *category_level_columns(F.col("category_tree")))


# Score features read from the credit and fraud documents: (output, document, path, kind).
SCORE_FEATURES = [
    ("main_items_price", "credit", "$.main_items_price.value", "number"),
    ("isir_debtors_100m", "credit", "$.isir_debtors_100m.value", "number"),
    ("email_domain_detail", "fraud", "$.email_domain_detail.value", "string"),
    ("ua_pc_tabl_mob_bot", "credit", "$.ua_pc_tabl_mob_bot.name", "string"),
    ("order_time", ("credit", "fraud"), ("$.order_time.value", "$.order_time.value"), "string"),
    ("suspicious_surname_count", ("credit", "credit"), ("$.suspicious_surname_count.value", "$.suspicious_surname_cnt.value"), "number"),
    ("numbers_in_email_flag", ("credit", "credit"), ("$.numbers_in_email_flag.value", "$.numbers_in_email_sign.value"), "boolean"),
    ("capitalized_name", ("credit", "credit"), ("$.capitalized_name.value", "$.name_caps_case.value"), "boolean"),
    ("ld_name_email", "credit", "$.ld_name_email.value", "number"),
    ("isir_050m_cls050m05d", "credit", "$.isir_050m_cls050m05d.value", "number"),
    ("numbers_in_email_sign", "credit", "$.numbers_in_email_sign.value", "boolean"),
    ("name_caps_case", "credit", "$.name_caps_case.value", "boolean"),
    ("suspicious_surname_cnt", "credit", "$.suspicious_surname_cnt.value", "number"),
    ("screen_resolution", "credit", "$.screen_resolution.value", "number"),
    ("main_items", "credit", "$.main_items.value", "number"),
    ("amount_main_items", "credit", "$.amount_main_items.value", "number"),
    ("expencatg_category_first", "fraud", "$.expencatg_category_first.value", "string"),
    ("geoskoring_1", "credit", "$.geoskoring_1.value", "number"),
    ("geoskoring_2", "fraud", "$.geoskoring_2.value", "number"),
    ("cnt_order_0100m07d", "credit", "$.cnt_order_0100m07d.value", "number"),
]
_READERS = {"number": J.number, "string": J.string, "boolean": J.boolean}


def score_feature_columns(credit_doc: Column, fraud_doc: Column) -> list[Column]:
    docs = {"credit": credit_doc, "fraud": fraud_doc}
    out = []
    for name, doc, path, kind in SCORE_FEATURES:
        read = _READERS[kind]
        if isinstance(doc, tuple):
            col = F.coalesce(*[read(docs[d], p) for d, p in zip(doc, path)])
        else:
            col = read(docs[doc], path)
        out.append(col.alias(name))
    return out


def score_features(bonuses: DataFrame) -> DataFrame:
    """Per score record: twenty typed features of the credit and fraud documents."""
    # Parse each document once in its own projection; the feature reads share it.
    parsed = bonuses.select(
        "customer_id", "credit_score", "category_slug", "fraud_score",
        J.parse(F.col("credit_result")).alias("_credit"), J.parse(F.col("fraud_result")).alias("_fraud"),
    )
    return parsed.select(
        "customer_id",
        *score_feature_columns(F.col("_credit"), F.col("_fraud")),
        F.col("credit_score").alias("credit_PD"),
        F.col("category_slug").alias("credit_rating"),
        F.col("fraud_score").alias("fraud_PD"),
    )


def fraud_rating(bonuses: DataFrame) -> DataFrame:
    """Per score record: the fraud probability as given and its grade A-D."""
    return bonuses.select("customer_id", F.col("fraud_score").alias("fraud_PD"), fraud_grade(F.col("fraud_score")).alias("fraud_rating"))


# ------------------------------------------------------------------ delinquency

def dpd_column(as_of: str) -> Column:
    return order_dpd(F.col("due_date"), F.col("payment_date"), F.col("payment_state"), as_of)


def order_delinquency(orders: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per order: days past due at the run date and the seven cumulative flags."""
    o = distinct_orders(orders).select(
        "id", "payment_state", read_date(F.col("due_date")).alias("due"), read_date(F.col("payment_date")).alias("paid")
    )
    dpd = days_past_due(F.col("due"), F.col("paid"), F.col("payment_state"), as_of)
    return o.select(
        F.col("id").alias("order_ID"),
        F.col("due").alias("due_date"),
        F.col("paid").alias("payment_date"),
        "payment_state",
        dpd.cast("int").alias("DPD"),
    ).select("*", *dpd_flags(F.col("DPD")))


def delinquency_by_shop(orders: DataFrame, shops: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per shop: orders, and those at least 1, 30 and 90 days past due at the run date."""
    o = external_orders(orders).select("eshop_id", dpd_column(as_of).alias("dpd"))
    agg = o.groupBy("eshop_id").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col("dpd") >= t).alias(f"dpd{t}_orders") for t in (1, 30, 90)],
    )
    s = shops.select(F.col("id").alias("eshop_id"), F.col("name").alias("eshop_name"))
    return agg.join(s, "eshop_id", "left").select("eshop_id", "eshop_name", "orders", "dpd1_orders", "dpd30_orders", "dpd90_orders")


def shop_delinquency_trend(orders: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per shop and order month: orders and the share at least 30 days past due."""
    o = external_orders(orders).select("eshop_id", month_of(created()).alias("month"), dpd_column(as_of).alias("dpd"))
    agg = o.where(F.col("month").isNotNull()).groupBy("eshop_id", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("dpd") >= 30).alias("dpd30_orders")
    )
    return agg.withColumn("dpd30_share", F.col("dpd30_orders") / F.col("orders"))


def fraud_grade_performance(orders: DataFrame, bonuses: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per fraud grade: order-score pairs and those at least 30 days past due.

    Orders are reduced to (customer, orders, late orders) and scores to (customer, grade,
    records) before they meet, so a customer's k orders and m score records cost one joined
    row per grade, never k * m rows.  A customer with no score record (or no customer) keeps
    one pair per order with no grade.
    """
    o = external_orders(orders).select("customer_id", (dpd_column(as_of) >= 30).alias("late"))
    per_customer = o.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("late")).alias("n_late"))
    grades = bonuses.where(F.col("customer_id").isNotNull()).select(
        "customer_id", fraud_grade(F.col("fraud_score")).alias("fraud_rating")
    ).groupBy("customer_id", "fraud_rating").agg(F.count(F.lit(1)).alias("n_scores"))
    per_records = F.coalesce(F.col("n_scores"), F.lit(1))
    return (
        per_customer.join(grades, "customer_id", "left")
        .groupBy("fraud_rating")
        .agg(
            F.sum(F.col("n_orders") * per_records).cast("bigint").alias("pairs"),
            F.sum(F.col("n_late") * per_records).cast("bigint").alias("dpd30_pairs"),
        )
    )


# ------------------------------------------------------------------ points

def daily_points(changes: DataFrame) -> DataFrame:
    """Per customer and calendar day, the points state of the highest-id change that day."""
    return last_by(
        changes.select("customer_id", "id", "points", "price_limit", "available_limit",
                       F.to_date(read_timestamp(F.col("created_at"))).alias("day")).where(F.col("day").isNotNull()),
        ["customer_id", "day"], [F.col("id")], ["points", "price_limit", "available_limit"],
    )


def points_on_order_day(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer's highest-id points change dated the order's calendar day (it may be
    later that day than the order)."""
    daily = daily_points(changes)
    o = distinct_orders(orders).select("id", "customer_id", F.to_date(created()).alias("day"))
    return o.join(daily, ["customer_id", "day"], "left").select(
        F.col("id").alias("order_ID"), F.col("customer_id").alias("cust_ID"), "points",
        F.col("price_limit").alias("limit"), "available_limit",
    )


def points_asof_order(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """The customer's latest points change at or before the order's creation time."""
    refs = changes.select(
        "customer_id", read_timestamp(F.col("created_at")).alias("ts"), F.col("id").alias("change_id"),
        "points", "price_limit", "available_limit",
    )
    probes = distinct_orders(orders).select("id", "customer_id", created().alias("ts"))
    joined = asof_latest(
        probes, refs, key="customer_id", time="ts", ref_tiebreak="change_id",
        ref_cols=["change_id", "points", "price_limit", "available_limit"], probe_cols=["id", "customer_id", "ts"],
    )
    return joined.select(
        F.col("id").alias("order_ID"), F.col("customer_id").alias("cust_ID"), "change_id", "points",
        F.col("price_limit").alias("limit"), "available_limit",
    )


def latest_points_state(changes: DataFrame) -> DataFrame:
    """Per customer: the highest-id points change (one partial aggregate, no sort)."""
    latest = last_by(
        changes.where(F.col("customer_id").isNotNull()), ["customer_id"], [F.col("id")],
        ["id", "created_at", "points", "price_limit", "available_limit"],
    )
    return latest.select("customer_id", F.col("id").alias("change_id"), "created_at", "points", "price_limit", "available_limit")


def migrated_customers(changes: DataFrame) -> DataFrame:
    """Customers whose points log carries the exact migration marker."""
    return (
        changes.where((F.col("description") == MIGRATION_MARKER) & F.col("customer_id").isNotNull())
        .select("customer_id").distinct()
        .withColumn("migrated_from_HC", F.lit("1"))
    )


def customer_exposure(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Per customer: orders, unpaid debt and the limits of the latest points change."""
    o = distinct_orders(orders).where(F.col("customer_id").isNotNull())
    debt = read_number(F.col("debt"), "decimal(18,2)")
    per_customer = o.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(~F.col("payment_state").eqNullSafe(PAID), debt)).cast("decimal(20,2)").alias("open_debt"),
    )
    latest = latest_points_state(changes).select(
        "customer_id", F.col("price_limit").alias("latest_limit"), F.col("available_limit").alias("latest_available")
    )
    return per_customer.join(latest, "customer_id", "full").select(
        "customer_id", F.coalesce(F.col("orders"), F.lit(0)).alias("orders"), "open_debt", "latest_limit", "latest_available"
    )


def goods_category_sales(goods: DataFrame, orders: DataFrame) -> DataFrame:
    """Per top-level category and order month: merchandise lines and their summed price."""
    lines = goods.where(is_merchandise(F.col("code"))).select(
        "order_id",
        F.regexp_replace(F.split_part(F.col("category_tree"), F.lit(","), F.lit(1)), r"[{}]", "").alias("category"),
        read_number(F.col("total_price"), "decimal(18,2)").alias("price"),
    )
    months = distinct_orders(orders).select(F.col("id").alias("order_id"), month_of(created()).alias("month"))
    return lines.join(months, "order_id", "left").groupBy("category", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast("decimal(20,2)").alias("amount")
    )


def approx_order_price_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per shop: exact order count and approximate median and 90th percentile of order value
    (``percentile_approx`` returns an observed value within 1/accuracy of the rank)."""
    o = distinct_orders(orders).where(F.col("eshop_id").isNotNull()).select(
        "eshop_id", read_number(F.col("total_price"), "decimal(18,2)").cast("double").alias("price")
    ).where(F.col("price").isNotNull())
    return o.groupBy("eshop_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("price", 0.5, accuracy).alias("p50"),
        F.percentile_approx("price", 0.9, accuracy).alias("p90"),
    )


# ------------------------------------------------------------------ readers

def _r(spark, d, name):
    return read_table(spark, d, name)


def order_intake_from(spark, d):
    return order_intake(_r(spark, d, "eshop_orders"))[0]


def order_shop_profile_from(spark, d):
    return order_shop_profile(_r(spark, d, "eshop_orders"), _r(spark, d, "eshops"))


def order_calendar_from(spark, d):
    return order_calendar(_r(spark, d, "eshop_orders"))


def shop_history_from(spark, d):
    return shop_history(_r(spark, d, "shop_histories"))


def main_item_from(spark, d):
    return main_item(_r(spark, d, "order_goods"))


def category_levels_from(spark, d):
    return category_levels(_r(spark, d, "order_goods"))


def score_features_from(spark, d):
    return score_features(_r(spark, d, "credit_bonuses"))


def fraud_rating_from(spark, d):
    return fraud_rating(_r(spark, d, "credit_bonuses"))


def order_delinquency_from(spark, d):
    return order_delinquency(_r(spark, d, "eshop_orders"))


def delinquency_by_shop_from(spark, d):
    return delinquency_by_shop(_r(spark, d, "eshop_orders"), _r(spark, d, "eshops"))


def shop_delinquency_trend_from(spark, d):
    return shop_delinquency_trend(_r(spark, d, "eshop_orders"))


def fraud_grade_performance_from(spark, d):
    return fraud_grade_performance(_r(spark, d, "eshop_orders"), _r(spark, d, "credit_bonuses"))


def points_on_order_day_from(spark, d):
    return points_on_order_day(_r(spark, d, "eshop_orders"), _r(spark, d, "points_changes"))


def points_asof_order_from(spark, d):
    return points_asof_order(_r(spark, d, "eshop_orders"), _r(spark, d, "points_changes"))


def latest_points_state_from(spark, d):
    return latest_points_state(_r(spark, d, "points_changes"))


def migrated_customers_from(spark, d):
    return migrated_customers(_r(spark, d, "points_changes"))


def customer_exposure_from(spark, d):
    return customer_exposure(_r(spark, d, "eshop_orders"), _r(spark, d, "points_changes"))


def goods_category_sales_from(spark, d):
    return goods_category_sales(_r(spark, d, "order_goods"), _r(spark, d, "eshop_orders"))


def approx_order_price_quantiles_from(spark, d):
    return approx_order_price_quantiles(_r(spark, d, "eshop_orders"))


# ------------------------------------------------------------------ portfolio views

def vintage_delinquency(orders: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per origination month (vintage) of orders outside the internal shop: orders and the
    share at least 1, 30 and 90 days past due at the run date (orders with unknown days past
    due count in the denominator only)."""
    o = external_orders(orders).select(month_of(created()).alias("vintage"), dpd_column(as_of).alias("dpd"))
    agg = o.where(F.col("vintage").isNotNull()).groupBy("vintage").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(F.col("dpd") >= t).alias(f"dpd{t}_orders") for t in (1, 30, 90)],
    )
    return agg.select(
        "vintage", "orders", "dpd1_orders", "dpd30_orders", "dpd90_orders",
        *[(F.col(f"dpd{t}_orders") / F.col("orders")).alias(f"dpd{t}_share") for t in (1, 30, 90)],
    )


GRADE_ORDER = ["A", "B", "C", "D"]


def customer_risk_profile(orders: DataFrame, bonuses: DataFrame, changes: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """One row per customer with orders: order count, unpaid debt, worst and 30+ days past
    due, the worst fraud grade among the customer's score records and the migration mark."""
    o = distinct_orders(orders).where(F.col("customer_id").isNotNull())
    debt = read_number(F.col("debt"), "decimal(18,2)")
    dpd = dpd_column(as_of)
    per_customer = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(~F.col("payment_state").eqNullSafe(PAID), debt)).cast("decimal(20,2)").alias("open_debt"),
        F.max(dpd).alias("max_dpd"),
        F.count_if(dpd >= 30).alias("dpd30_orders"),
    )
    # Grades A < B < C < D order alphabetically, so the worst grade is the maximum.
    grades = bonuses.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max(fraud_grade(F.col("fraud_score"))).alias("worst_fraud_grade")
    )
    migrated = migrated_customers(changes)
    return (
        per_customer.join(grades, "customer_id", "left")
        .join(migrated, "customer_id", "left")
        .select("customer_id", "orders", "open_debt", F.col("max_dpd").cast("int").alias("max_dpd"), "dpd30_orders",
                "worst_fraud_grade", F.coalesce(F.col("migrated_from_HC"), F.lit("0")).alias("migrated_from_HC"))
    )


def vintage_delinquency_from(spark, d):
    return vintage_delinquency(_r(spark, d, "eshop_orders"))


def customer_risk_profile_from(spark, d):
    return customer_risk_profile(_r(spark, d, "eshop_orders"), _r(spark, d, "credit_bonuses"), _r(spark, d, "points_changes"))
