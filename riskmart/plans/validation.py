"""Validator queries: validator-set runs (one per validation stage of an order or precheck)
and their per-validator results.

A run belongs to an order when its order_id text, trimmed, reads as a number.  Runs of the
cancelled state (5) or with no state never count as outcomes.  Runs without an order id --
prechecks, a large share of all runs -- are routed around order joins instead of joining on
a NULL key, which would pile them all into one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions import json as J
from riskmart.functions.parsing import order_number, read_number, read_timestamp
from riskmart.functions.rules import (
    ADDRESS_VALIDATOR,
    APPROVING_STAGES,
    CANCELLED_RUN_STATE,
    ERROR_RESULT,
    FAILED_RESULT,
    PHONE_CONFIGS,
    PHONE_VALIDATOR,
    STAGES,
)
from riskmart.plans.orders import INTERNAL_SHOP, distinct_orders, dpd_column
from riskmart.sources.tables import read_table

STAGE_COLUMNS = ["valresult_customer_created", "valresult_first_order", "valresult_second_order", "valresult_ID_card", "valresult_personal_id"]


def order_value(c: Column) -> Column:
    """The exact numeric value of a trimmed order reference (NULL when it is no number)."""
    return read_number(F.trim(c), "decimal(38,10)")


def counted_runs(runs: DataFrame) -> DataFrame:
    """Runs that concern an order and have a live outcome, with ``order_key`` (bigint)."""
    return runs.where(
        order_value(F.col("order_id")).isNotNull()
        & F.col("state").isNotNull()
        & (F.col("state") != CANCELLED_RUN_STATE)
    ).withColumn("order_key", order_number(F.col("order_id")))


def is_phone_result() -> Column:
    return (F.col("validator_slug") == PHONE_VALIDATOR) & F.col("validator_config_id").isin(PHONE_CONFIGS)


def phone_results(results: DataFrame) -> DataFrame:
    return results.where(is_phone_result())


def telco_score_of(attrs: Column) -> Column:
    return J.double(J.parse(attrs), "$.telco_score")


def telco_columns(score: Column) -> list[Column]:
    return [F.when(score.isNotNull(), "Yes").otherwise("No").alias("telco_consent"), score.alias("telco_score")]


def telco_score(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per live order run and phone result: the operator score and whether one was given."""
    r = counted_runs(runs).select(F.col("id").alias("validator_set_result_id"), "order_key")
    v = phone_results(results).select("validator_set_result_id", telco_score_of(F.col("computed_attrs")).alias("telco_score"))
    return r.join(v, "validator_set_result_id").select(F.col("order_key").alias("order_id"), *telco_columns(F.col("telco_score")))


def _geo_field(doc: Column, field: str, read) -> Column:
    return F.coalesce(read(doc, f"$.geoapply_response.{field}"), read(doc, f"$.geo_apply_response.{field}"))


def geo_columns(doc: Column) -> list[Column]:
    return [
        _geo_field(doc, "geo_segmentation", J.string).alias("geo_segment"),
        _geo_field(doc, "probability_of_default", J.number).alias("geo_PD"),
        (_geo_field(doc, "rate_of_enforceability", J.number) / F.lit(100)).cast("decimal(38,6)").alias("geo_ER"),
        _geo_field(doc, "is_government_office_address", J.boolean).alias("is_gov_office"),
        _geo_field(doc, "income_decile", J.number).alias("income_decile"),
    ]


def is_address_result() -> Column:
    return (
        F.col("result").isNotNull() & (F.col("result") != ERROR_RESULT)
        & (F.col("validator_slug") == ADDRESS_VALIDATOR)
        & F.col("computed_attrs").isNotNull() & (F.col("computed_attrs") != "{}")
    )


def address_results(results: DataFrame) -> DataFrame:
    return results.where(is_address_result())


def geo_score(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct address-risk results per order, each field under either JSON root."""
    r = counted_runs(runs).select(F.col("id").alias("validator_set_result_id"), "order_key")
    v = address_results(results).select("validator_set_result_id", J.parse(F.col("computed_attrs")).alias("_doc"))
    return r.join(v, "validator_set_result_id").select(F.col("order_key").alias("order_id"), *geo_columns(F.col("_doc"))).distinct()


def validation_stages(runs: DataFrame) -> DataFrame:
    """Per order, the outcome states of the five stages; one row per combination.

    Per stage the set of distinct states is at most the handful of run states, so the
    per-order sets are bounded whatever the data volume.
    """
    r = counted_runs(runs).where(F.col("validator_set_slug").isin(STAGES))
    sets = r.groupBy("order_key").agg(
        *[F.collect_set(F.when(F.col("validator_set_slug") == s, F.col("state"))).alias(c) for s, c in zip(STAGES, STAGE_COLUMNS)]
    )
    out = sets
    for c in STAGE_COLUMNS:
        values = F.when(F.size(c) == 0, F.array(F.lit(None).cast("bigint"))).otherwise(F.col(c))
        out = out.withColumn(c, F.explode(values))
    return out.select(F.col("order_key").alias("order_id"), *STAGE_COLUMNS)


def stage_outcome_funnel(runs: DataFrame) -> DataFrame:
    """Per validator-set slug and run state: runs and distinct orders concerned."""
    return runs.groupBy("validator_set_slug", "state").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct(order_number(F.col("order_id"))).alias("orders")
    )


def validator_failure_rates(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per validator, configuration and month of the run: results, failures and errors."""
    months = runs.select(
        F.col("id").alias("validator_set_result_id"),
        F.trunc(F.to_date(read_timestamp(F.col("created_at"))), "month").alias("month"),
    )
    return (
        results.join(months, "validator_set_result_id", "left")
        .groupBy("validator_slug", "validator_config_id", "month")
        .agg(
            F.count(F.lit(1)).alias("results"),
            F.count_if(F.col("result") == FAILED_RESULT).alias("failed"),
            F.count_if(F.col("result") == ERROR_RESULT).alias("errors"),
        )
    )


def orders_by_value(orders: DataFrame) -> DataFrame:
    """Distinct orders with ``_order_value``: the id as the exact decimal that order
    references of validator runs are compared with."""
    o = distinct_orders(orders)
    return o.withColumn("_order_value", F.col("id").cast("decimal(38,10)"))


def telco_coverage_by_shop(orders: DataFrame, runs: DataFrame, results: DataFrame) -> DataFrame:
    """Per shop: orders with a live approving run, and those of them whose approving runs got
    a phone-operator score.  Runs are reduced to one row per order before meeting orders."""
    approving = counted_runs(runs).where(F.col("validator_set_slug").isin(APPROVING_STAGES)).select(
        F.col("id").alias("validator_set_result_id"), order_value(F.col("order_id")).alias("_order_value")
    )
    scored_runs = (
        phone_results(results)
        .where(telco_score_of(F.col("computed_attrs")).isNotNull())
        .select("validator_set_result_id").distinct()
        .withColumn("_scored", F.lit(True))
    )
    per_order = approving.join(scored_runs, "validator_set_result_id", "left").groupBy("_order_value").agg(
        F.max(F.coalesce(F.col("_scored"), F.lit(False))).alias("_scored")
    )
    o = orders_by_value(orders).where(F.col("eshop_id").isNotNull() & (F.col("eshop_id") != INTERNAL_SHOP))
    return o.join(per_order, "_order_value").groupBy("eshop_id").agg(
        F.count(F.lit(1)).alias("approved_orders"), F.count_if(F.col("_scored")).alias("scored_orders")
    )


def geo_segment_risk(orders: DataFrame, runs: DataFrame, results: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per address-risk segment: orders carrying it and those 30+ days past due; (order,
    segment) pairs are made distinct before they meet the orders."""
    r = runs.where(
        order_value(F.col("order_id")).isNotNull() & F.col("state").isNotNull() & (F.col("state") != CANCELLED_RUN_STATE)
    ).select(F.col("id").alias("validator_set_result_id"), order_value(F.col("order_id")).alias("_order_value"))
    v = address_results(results).select(
        "validator_set_result_id", _geo_field(J.parse(F.col("computed_attrs")), "geo_segmentation", J.string).alias("geo_segment")
    ).where(F.col("geo_segment").isNotNull())
    seg = r.join(v, "validator_set_result_id").select("_order_value", "geo_segment").distinct()
    o = orders_by_value(orders).select("_order_value", (dpd_column(as_of) >= 30).alias("_late"))
    return seg.join(o, "_order_value").groupBy("geo_segment").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_late")).alias("dpd30_orders")
    )


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Classify each run as an order run, a precheck run or neither."""
    is_order = order_value(F.col("order_id")).isNotNull()
    is_precheck = order_value(F.col("precheck_id")).isNotNull()
    return runs.withColumn(
        "run", F.when(is_order, "order").when(is_precheck, "precheck").otherwise(F.lit(None).cast("string"))
    )


def order_join_key(run: Column, value: Column, spread: Column) -> Column:
    """Join key of a run to its order: (True, order value) for order runs; for other runs a
    key that matches no order and is spread by ``spread``, so the many runs without an order
    neither pile into one task (as a NULL key would) nor need a second scan."""
    is_order = run == "order"
    return F.struct(is_order.alias("o"), F.when(is_order, value).otherwise(spread.cast("decimal(38,10)")).alias("v"))


def validator_audit(runs: DataFrame, results: DataFrame, orders: DataFrame, shops: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Every run paired with each of its results (a run without results gives one row),
    classified as order or precheck run, with the shop of an order run's order."""
    is_order = F.coalesce(F.col("run"), F.lit("")) == "order"
    r = resolve_runs(runs).withColumn("customer_id", F.when(is_order, read_number(F.trim(F.col("customer_id")), "decimal(38,0)")))
    s = shops.select(F.col("id").alias("_eshop_id"), F.col("name").alias("eshop_name"))
    o = orders_by_value(orders).select(
        F.struct(F.lit(True).alias("o"), F.col("_order_value").alias("v")).alias("_key"), F.col("eshop_id").alias("_eshop_id")
    )
    # Only order runs are sent to the orders; all the others go straight to their results.
    ordered = (
        r.where(is_order).withColumn("_key", order_join_key(F.col("run"), order_value(F.col("order_id")), F.col("id")))
        .join(o.join(s, "_eshop_id", "left"), "_key", "left")
        .where(F.col("_eshop_id").isNull() | (F.col("_eshop_id") != INTERNAL_SHOP))
        .drop("_key")
    )
    classified = ordered.unionByName(r.where(~is_order), allowMissingColumns=True)
    v = results.select(
        "validator_set_result_id", F.col("validator_slug").alias("validator"), "validator_config_id",
        F.col("result").alias("val_result_code"), "fail_action", "computed_attrs", "message",
    )
    joined = classified.join(v, classified["id"] == v["validator_set_result_id"], "left")
    return joined.select(
        F.lit(_dt.date.fromisoformat(as_of)).alias("rep_date"),
        "eshop_name", "customer_id", "run", "order_id", "precheck_id",
        F.col("id").alias("valset_id"), F.col("validator_set_id").alias("valset_desc"), "created_at",
        F.col("state").alias("valset_result_code"),
        "validator", "validator_config_id", "val_result_code", "fail_action", "computed_attrs", "message",
    )


# ------------------------------------------------------------------ readers

def _r(spark, d, name):
    return read_table(spark, d, name)


def telco_score_from(spark, d):
    return telco_score(_r(spark, d, "validator_runs"), _r(spark, d, "validator_results"))


def geo_score_from(spark, d):
    return geo_score(_r(spark, d, "validator_runs"), _r(spark, d, "validator_results"))


def validation_stages_from(spark, d):
    return validation_stages(_r(spark, d, "validator_runs"))


def stage_outcome_funnel_from(spark, d):
    return stage_outcome_funnel(_r(spark, d, "validator_runs"))


def validator_failure_rates_from(spark, d):
    return validator_failure_rates(_r(spark, d, "validator_runs"), _r(spark, d, "validator_results"))


def telco_coverage_by_shop_from(spark, d):
    return telco_coverage_by_shop(_r(spark, d, "eshop_orders"), _r(spark, d, "validator_runs"), _r(spark, d, "validator_results"))


def geo_segment_risk_from(spark, d):
    return geo_segment_risk(_r(spark, d, "eshop_orders"), _r(spark, d, "validator_runs"), _r(spark, d, "validator_results"))


def validator_audit_from(spark, d):
    return validator_audit(_r(spark, d, "validator_runs"), _r(spark, d, "validator_results"), _r(spark, d, "eshop_orders"), _r(spark, d, "eshops"))
