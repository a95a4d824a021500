"""The two order-side data products: the wide order mart and the validator mart.

Both are single lazy plans of left joins on pre-reduced sides.  Every side that can fan out
(several score records per customer, several phone results per order, several outcome
combinations of the validation stages) is projected to its output columns and made distinct
before it is joined, so the final rows are distinct without a DISTINCT over all columns.

Extracts the landing tables do not carry (customer identity, order addresses, device
fingerprints, codebooks, validator configurations, prechecks) are optional inputs; without
them their columns are NULL.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions import json as J
from riskmart.functions.parsing import read_date, read_number
from riskmart.functions.rules import STAGES, customer_type, dpd_flags, days_past_due, fraud_grade
from riskmart.plans import orders as O
from riskmart.plans import validation as V

IDENTITY_COLUMNS = ["birth_date", "cust_RC", "cust_IC", "id_card_no", "id_card_expiry_date", "is_blocked", "is_emergency", "is_required_id_card"]
ADDRESS_COLUMNS = ["ba_zip_code", "ba_city", "ba_street", "da_zip_code", "da_city", "da_street"]
FINGERPRINT_COLUMNS = ["local_ips", "footprint", "user_agent", "cookie", "resolution", "social_leaks"]
BILLING, DELIVERY = 1, 2


@dataclass
class OrderMartInputs:
    orders: DataFrame
    shops: DataFrame
    goods: DataFrame
    bonuses: DataFrame
    histories: DataFrame
    changes: DataFrame
    runs: DataFrame
    results: DataFrame
    customers: DataFrame | None = None  # user_ptr_id, birth_date, personal_id, id_card_no, id_card_expiry_date, is_blocked, is_emergency, is_required_id_card
    addresses: DataFrame | None = None  # order_id, type, zip_code, normalized_city, normalized_full_street
    fingerprints: DataFrame | None = None  # id, value, source_data_id
    fingerprint_data: DataFrame | None = None  # id, local_ips, user_agent, cookie, resolution, social_leaks
    order_states: DataFrame | None = None  # state, Finished, state_desc_EN
    state_reasons: DataFrame | None = None  # state_reason, state_reason_desc_EN
    debt_states: DataFrame | None = None  # debt_state, debt_state_CZ
    run_states: DataFrame | None = None  # state, state_desc_EN


def _nulls(names, dtype="string") -> list[Column]:
    return [F.lit(None).cast(dtype).alias(n) for n in names]


# ------------------------------------------------------------------ order attribute joins

def order_customer_identity(orders: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Customer birth date, personal and ID-card numbers, card expiry and block flags per order."""
    o = O.distinct_orders(orders).select(F.col("id").alias("order_ID"), "customer_id", F.col("tin").alias("cust_IC"))
    if customers is None:
        return o.select("order_ID", *_nulls(["birth_date", "cust_RC"]), "cust_IC", *_nulls(IDENTITY_COLUMNS[3:]))
    c = customers.select(
        F.col("user_ptr_id").alias("customer_id"), "birth_date", F.col("personal_id").alias("cust_RC"), "id_card_no",
        "id_card_expiry_date", "is_blocked", "is_emergency", "is_required_id_card",
    ).distinct()
    return o.join(c, "customer_id", "left").select("order_ID", *IDENTITY_COLUMNS)


def order_address_split(orders: DataFrame, addresses: DataFrame | None) -> DataFrame:
    """Billing and delivery ZIP, city and street per order; ';' removed from streets."""
    o = O.distinct_orders(orders).select(F.col("id").alias("order_ID"))
    if addresses is None:
        return o.select("order_ID", *_nulls(ADDRESS_COLUMNS))

    def role(kind: int, prefix: str) -> DataFrame:
        return addresses.where(F.col("type").cast("int") == kind).select(
            F.col("order_id").alias("order_ID"), F.col("zip_code").alias(f"{prefix}_zip_code"),
            F.col("normalized_city").alias(f"{prefix}_city"),
            F.replace(F.col("normalized_full_street"), F.lit(";"), F.lit("")).alias(f"{prefix}_street"),
        ).distinct()

    return o.join(role(BILLING, "ba"), "order_ID", "left").join(role(DELIVERY, "da"), "order_ID", "left").select("order_ID", *ADDRESS_COLUMNS)


def device_fingerprint(orders: DataFrame, fingerprints: DataFrame | None, fingerprint_data: DataFrame | None) -> DataFrame:
    """The computed footprint and raw fingerprint data of each order's device.

    The order refers to its fingerprint by a number stored as text; an empty, 'n/a' or other
    non-numeric reference finds nothing.
    """
    o = O.distinct_orders(orders).select(F.col("id").alias("order_ID"), _fingerprint_key(F.col("fingerprint_id"), F.col("id")).alias("_fp"))
    return _join_or_null(o, _fingerprint_side(fingerprints, fingerprint_data), "_fp", FINGERPRINT_COLUMNS).select("order_ID", *FINGERPRINT_COLUMNS)


def order_state_labels(orders: DataFrame, order_states: DataFrame | None, state_reasons: DataFrame | None, debt_states: DataFrame | None) -> DataFrame:
    """Order state, state reason and debt state decoded through their codebooks."""
    o = O.distinct_orders(orders).select(F.col("id").alias("order_ID"), "state", "state_reason", "debt_state")
    if order_states is not None:
        o = o.join(order_states.select("state", F.col("Finished").alias("finished"), F.col("state_desc_EN").alias("state_desc")), "state", "left")
    else:
        o = o.select("*", *_nulls(["finished", "state_desc"]))
    if state_reasons is not None:
        o = o.join(state_reasons.select("state_reason", F.col("state_reason_desc_EN").alias("state_reason_desc")), "state_reason", "left")
    else:
        o = o.select("*", *_nulls(["state_reason_desc"]))
    if debt_states is not None:
        o = o.join(debt_states.select("debt_state", "debt_state_CZ"), "debt_state", "left")
    else:
        o = o.select("*", *_nulls(["debt_state_CZ"]))
    return o.select("order_ID", "state", "finished", "state_desc", "state_reason", "state_reason_desc", "debt_state", "debt_state_CZ")


# ------------------------------------------------------------------ the order mart

def validation_facts(runs: DataFrame, results: DataFrame, run_states: DataFrame | None) -> DataFrame:
    """Per order, its distinct phone scores, address-risk results and decoded outcomes of the five
    stages, one row per combination.

    Runs and results are read and joined once for all of them.  States are decoded before the
    per-order sets are built (the code as text when no codebook is given; an unknown code decodes
    to NULL).
    """
    r = V.counted_runs(runs)
    if run_states is None:
        r = r.withColumn("_outcome", F.col("state").cast("string"))
    else:
        book = run_states.select(F.col("state").cast("bigint").alias("state"), F.col("state_desc_EN").alias("_outcome"))
        r = r.join(book, "state", "left")
    r = r.select(F.col("id").alias("validator_set_result_id"), "order_key", "validator_set_slug", "_outcome")
    phone, address, doc = V.is_phone_result(), V.is_address_result(), F.col("_doc")
    scores = (
        results.where(phone | address)
        .select("validator_set_result_id", phone.alias("_phone"), address.alias("_address"), J.parse(F.col("computed_attrs")).alias("_doc"))
        .select("validator_set_result_id", F.when(F.col("_phone"), F.struct(*V.telco_columns(J.double(doc, "$.telco_score")))).alias("_telco"),
                F.when(F.col("_address"), F.struct(*V.geo_columns(doc))).alias("_geo"))
    )
    stages = [F.when(F.col("validator_set_slug") == s, F.struct("_outcome")).alias(c) for s, c in zip(STAGES, V.STAGE_COLUMNS)]
    out = r.join(scores, "validator_set_result_id", "left").select("order_key", "_telco", "_geo", *stages)
    sets = ["_telco", "_geo", *V.STAGE_COLUMNS]
    out = out.groupBy("order_key").agg(*[F.collect_set(c).alias(c) for c in sets])
    for c in sets:
        out = out.withColumn(c, F.explode_outer(c))
    return out.select(F.col("order_key").alias("order_id"), "_telco.*", "_geo.*", *[F.col(c)["_outcome"].alias(c) for c in V.STAGE_COLUMNS])


ORDER_MART_COLUMNS = [
    "rep_date", "order_ID", "cust_ID", "type", "cust_type", "migrated_from_HC", "created_at", "created_date", "created_year",
    "created_month", "created_week", "created_day", "created_hour", "finished", "name", "first_name", "last_name",
    "before_degree", "after_degree", "birth_date", "cust_RC", "cust_IC", "id_card_no", "id_card_expiry_date", "email",
    "phone", "ip_address", "local_ips", "footprint", "user_agent", "cookie", "resolution", "social_leaks", "is_blocked",
    "is_emergency", "is_required_id_card", "eshop_id", "eshop_name", "eshop_cust_type", "transaction_count",
    "cashless_count", "total_spending", "earliest_transaction", "latest_transaction", "main_items_count",
    *[f for f, _, _, _ in O.SCORE_FEATURES], "credit_PD", "credit_rating", "fraud_PD", "fraud_rating", "points", "limit",
    "available_limit", "telco_consent", "telco_score", "geo_segment", "geo_PD", "geo_ER", "is_gov_office", "income_decile",
    "state", "state_desc", "state_reason", "state_reason_desc", "total_price", "main_item_name", "main_item_cat_1",
    "main_item_cat_2", "main_item_cat_3", "main_item_cat_4", "main_item_cat_5", "main_item_price", *ADDRESS_COLUMNS,
    *V.STAGE_COLUMNS, "due_date", "debt", "customer_debt", "payment_date", "payment_state", "customer_payment_state",
    "debt_state", "debt_state_CZ", "DPD", "DPD1", "DPD4", "DPD10", "DPD20", "DPD30", "DPD60", "DPD90",
]


def _customer_side(customers: DataFrame | None) -> DataFrame | None:
    if customers is None:
        return None
    return customers.select(
        F.col("user_ptr_id").alias("cust_ID"), "birth_date", F.col("personal_id").alias("cust_RC"), "id_card_no",
        "id_card_expiry_date", "is_blocked", "is_emergency", "is_required_id_card",
    ).distinct()


def _address_side(addresses: DataFrame | None) -> DataFrame | None:
    if addresses is None:
        return None

    def role(kind: int, prefix: str) -> DataFrame:
        return addresses.where(F.col("type").cast("int") == kind).select(
            F.col("order_id").alias("order_ID"), F.col("zip_code").alias(f"{prefix}_zip_code"),
            F.col("normalized_city").alias(f"{prefix}_city"),
            F.replace(F.col("normalized_full_street"), F.lit(";"), F.lit("")).alias(f"{prefix}_street"),
        ).distinct()

    return role(BILLING, "ba").join(role(DELIVERY, "da"), "order_ID", "full")


def _fingerprint_key(reference: Column, spread: Column) -> Column:
    """Join key of an order to its fingerprint: (True, number).  The many orders without a readable
    number get a key that matches nothing and is spread by ``spread``, not one NULL for one task."""
    number = read_number(reference, "decimal(38,0)")
    return F.struct(number.isNotNull().alias("known"), F.coalesce(number, spread.cast("decimal(38,0)")).alias("number"))


def _fingerprint_side(fingerprints: DataFrame | None, fingerprint_data: DataFrame | None) -> DataFrame | None:
    if fingerprints is None:
        return None
    key = F.struct(F.lit(True).alias("known"), F.col("id").cast("decimal(38,0)").alias("number"))
    fp = fingerprints.select(key.alias("_fp"), F.col("value").alias("footprint"), "source_data_id")
    if fingerprint_data is None:
        return fp.drop("source_data_id").select("*", *_nulls([c for c in FINGERPRINT_COLUMNS if c != "footprint"]))
    data = fingerprint_data.select(
        F.col("id").alias("source_data_id"), "local_ips", F.replace(F.col("user_agent"), F.lit(";"), F.lit("|")).alias("user_agent"),
        "cookie", "resolution", "social_leaks",
    )
    return fp.join(data, "source_data_id", "left").drop("source_data_id")


def _join_or_null(df: DataFrame, side: DataFrame | None, on, columns, how: str = "left") -> DataFrame:
    if side is None:
        return df.select("*", *_nulls([c for c in columns if c not in df.columns]))
    return df.join(side, on, how)


def order_mart(t: OrderMartInputs, as_of: str = RUN_DATE) -> DataFrame:
    """The wide pay-later order table, one row per order and combination of fanned-out facts,
    for orders of every shop except the internal one (orders without a shop are left out).

    The order table is deduplicated once.  Sides keyed by customer, by customer and day and by
    fingerprint are joined to a narrow projection of order keys; the wide order rows then take
    every side in joins on the order id, and the sides that can fan out (scores, validation facts)
    join last.
    Codebooks and shops are small dimension tables that the planner broadcasts by size.
    """
    o = O.distinct_orders(t.orders).where(F.col("eshop_id") != O.INTERNAL_SHOP)
    base = o.select(
        F.col("id").alias("order_ID"), F.col("customer_id").alias("cust_ID"), "type", customer_type(F.col("type")).alias("cust_type"),
        "created_at", *O.calendar_columns(F.col("created_at")), "name", "first_name", "last_name", "before_degree", "after_degree",
        F.col("tin").alias("cust_IC"), "email", "phone", "ip_address", "eshop_id", "state", "state_reason", "debt_state",
        "total_price", "due_date", "debt", F.col("real_customer_debt").alias("customer_debt"), "payment_date", "payment_state",
        "customer_payment_state", _fingerprint_key(F.col("fingerprint_id"), F.col("id")).alias("_fp"),
    )
    shops = t.shops.select(F.col("id").alias("eshop_id"), F.col("name").alias("eshop_name"))
    migrated = O.migrated_customers(t.changes).withColumnRenamed("customer_id", "cust_ID")
    history = O.shop_history(t.histories).withColumnRenamed("customer_id", "cust_ID")
    scores = (
        O.score_features(t.bonuses)
        .withColumn("fraud_rating", fraud_grade(F.col("fraud_PD")))
        .withColumnRenamed("customer_id", "cust_ID")
        .distinct()
    )
    daily_points = O.daily_points(t.changes).withColumnRenamed("customer_id", "cust_ID").withColumnRenamed("price_limit", "limit")
    items = O.main_item(t.goods).select(
        F.col("order_id").alias("order_ID"), "main_items_count", "main_item_name",
        *O.category_level_columns(F.col("main_item_category_tree"), prefix="main_item_cat_"), "main_item_price",
    )
    checks = validation_facts(t.runs, t.results, t.run_states).withColumnRenamed("order_id", "order_ID")

    # Customer-, day- and fingerprint-keyed sides meet a narrow key projection of the orders;
    # the wide order rows, already partitioned by order id after deduplication, then take all
    # per-order facts in order-keyed joins, so they are shuffled once rather than once per key.
    keys = base.select("order_ID", "cust_ID", F.col("created_date").alias("_day"), "_fp")
    facts = keys.join(migrated, "cust_ID", "left").join(history, "cust_ID", "left")
    facts = _join_or_null(facts, _customer_side(t.customers), "cust_ID", [c for c in IDENTITY_COLUMNS if c != "cust_IC"])
    facts = facts.join(scores, "cust_ID", "left")
    facts = facts.join(daily_points.withColumnRenamed("day", "_day"), ["cust_ID", "_day"], "left")
    facts = _join_or_null(facts, _fingerprint_side(t.fingerprints, t.fingerprint_data), "_fp", FINGERPRINT_COLUMNS)
    facts = facts.drop("cust_ID", "_day", "_fp")

    mart = base.drop("_fp").join(shops, "eshop_id", "left")
    # Codebooks.
    if t.order_states is not None:
        mart = mart.join(t.order_states.select("state", F.col("Finished").alias("finished"), F.col("state_desc_EN").alias("state_desc")), "state", "left")
    if t.state_reasons is not None:
        mart = mart.join(t.state_reasons.select("state_reason", F.col("state_reason_desc_EN").alias("state_reason_desc")), "state_reason", "left")
    if t.debt_states is not None:
        mart = mart.join(t.debt_states.select("debt_state", "debt_state_CZ"), "debt_state", "left")
    mart = mart.select("*", *_nulls([c for c in ("finished", "state_desc", "state_reason_desc", "debt_state_CZ") if c not in mart.columns]))
    # Order-keyed sides, the fanning-out ones last.
    mart = mart.join(items, "order_ID", "left")
    mart = _join_or_null(mart, _address_side(t.addresses), "order_ID", ADDRESS_COLUMNS)
    mart = mart.join(facts, "order_ID", "left")
    mart = mart.join(checks, "order_ID", "left")
    due, paid = read_date(F.col("due_date")), read_date(F.col("payment_date"))
    mart = mart.withColumn("rep_date", F.lit(_dt.date.fromisoformat(as_of))).withColumn(
        "DPD", days_past_due(due, paid, F.col("payment_state"), as_of).cast("int")
    )
    flags = {f"DPD{x}" for x in (1, 4, 10, 20, 30, 60, 90)}
    return mart.select(*[c for c in ORDER_MART_COLUMNS if c not in flags], *dpd_flags(F.col("DPD")))


# ------------------------------------------------------------------ the validator mart

@dataclass
class ValidatorMartInputs:
    runs: DataFrame
    results: DataFrame
    orders: DataFrame
    shops: DataFrame
    configs: DataFrame | None = None  # id, title
    prechecks: DataFrame | None = None  # id, eshop_id, matched_customer_id
    run_states: DataFrame | None = None  # state, state_desc_EN
    result_codes: DataFrame | None = None  # result, result_desc_EN
    fail_actions: DataFrame | None = None  # failed_action, fail_desc_EN


VALIDATOR_MART_COLUMNS = [
    "rep_date", "eshop_name", "customer_id", "run", "order_id", "precheck_id", "valset_id", "valset_desc", "created_at",
    "valset_result_code", "valset_result_desc", "validator", "validator_config_id", "title", "val_result_code",
    "val_result_desc", "fail_action", "fail_action_desc", "computed_attrs", "message",
]


def validator_mart(t: ValidatorMartInputs, as_of: str = RUN_DATE) -> DataFrame:
    """Every validator-set run with each of its results, decoded, with run kind, shop and
    customer.  Order runs take shop and customer from the order, precheck runs from the
    precheck; runs whose order or precheck belongs to the internal shop are left out.  No DISTINCT: repeated results repeat."""
    r = V.resolve_runs(t.runs)
    kind = F.coalesce(F.col("run"), F.lit(""))
    # Runs of the other kind get a key that matches nothing and is spread by run id.
    orders = V.orders_by_value(t.orders).select(
        F.struct(F.lit(True).alias("o"), F.col("_order_value").alias("v")).alias("_order_key"), F.col("eshop_id").alias("_order_shop")
    )
    r = r.withColumn("_order_key", V.order_join_key(kind, V.order_value(F.col("order_id")), F.col("id"))).join(orders, "_order_key", "left")
    if t.prechecks is not None:
        pre = t.prechecks.select(
            F.struct(F.lit(True).alias("o"), F.col("id").cast("decimal(38,10)").alias("v")).alias("_pre_key"), F.col("eshop_id").alias("_pre_shop"),
            read_number(F.trim(F.col("matched_customer_id").cast("string")), "decimal(38,0)").alias("_pre_customer"),
        )
        # Order runs can name a precheck too, whose shop counts for the filter below.
        pre_value = V.order_value(F.col("precheck_id"))
        pre_kind = F.when(pre_value.isNotNull(), F.lit("order")).otherwise(F.lit(""))
        r = r.withColumn("_pre_key", V.order_join_key(pre_kind, pre_value, F.col("id"))).join(pre, "_pre_key", "left")
    else:
        r = r.select("*", F.lit(None).cast("bigint").alias("_pre_shop"), F.lit(None).cast("decimal(38,0)").alias("_pre_customer"))
    r = r.where(
        (F.col("_order_shop").isNull() | (F.col("_order_shop") != O.INTERNAL_SHOP))
        & (F.col("_pre_shop").isNull() | (F.col("_pre_shop") != O.INTERNAL_SHOP))
    )
    shop = F.when(F.col("run") == "order", F.col("_order_shop")).when(F.col("run") == "precheck", F.col("_pre_shop"))
    customer = F.when(F.col("run") == "order", read_number(F.trim(F.col("customer_id")), "decimal(38,0)")).when(
        F.col("run") == "precheck", F.col("_pre_customer")
    )
    shops = t.shops.select(F.col("id").alias("_shop"), F.col("name").alias("eshop_name"))
    r = r.select("*", shop.alias("_shop"), customer.alias("_customer")).join(shops, "_shop", "left")
    v = t.results.select(
        "validator_set_result_id", F.col("validator_slug").alias("validator"), "validator_config_id",
        F.col("result").alias("val_result_code"), "fail_action", "computed_attrs", "message",
    )
    if t.configs is not None:
        v = v.join(t.configs.select(F.col("id").cast("string").alias("validator_config_id"), "title"), "validator_config_id", "left")
    else:
        v = v.withColumn("title", F.lit(None).cast("string"))
    if t.result_codes is not None:
        v = v.join(t.result_codes.select(F.col("result").alias("val_result_code"), F.col("result_desc_EN").alias("val_result_desc")), "val_result_code", "left")
    else:
        v = v.withColumn("val_result_desc", F.lit(None).cast("string"))
    if t.fail_actions is not None:
        v = v.join(t.fail_actions.select(F.col("failed_action").alias("fail_action"), F.col("fail_desc_EN").alias("fail_action_desc")), "fail_action", "left")
    else:
        v = v.withColumn("fail_action_desc", F.lit(None).cast("string"))
    joined = r.join(v, r["id"] == v["validator_set_result_id"], "left")
    if t.run_states is not None:
        joined = joined.join(t.run_states.select(F.col("state").cast("bigint").alias("state"), F.col("state_desc_EN").alias("valset_result_desc")), "state", "left")
    else:
        joined = joined.withColumn("valset_result_desc", F.lit(None).cast("string"))
    return joined.select(
        F.lit(_dt.date.fromisoformat(as_of)).alias("rep_date"), "eshop_name", F.col("_customer").alias("customer_id"), "run",
        "order_id", "precheck_id", F.col("id").alias("valset_id"), F.col("validator_set_id").alias("valset_desc"), "created_at",
        F.col("state").alias("valset_result_code"), "valset_result_desc", "validator", "validator_config_id", "title",
        "val_result_code", "val_result_desc", "fail_action", "fail_action_desc", "computed_attrs", "message",
    )
