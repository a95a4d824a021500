"""Customer clusters for fraud review: customers linked through a shared e-mail or phone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.components import connected_components
from riskmart.sources.tables import read_table

MIN_PHONE_DIGITS = 9


def contact_keys(orders: DataFrame) -> DataFrame:
    """(customer_id, key): the normalized e-mail and phone of each order of a customer."""
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    base = orders.where(F.col("customer_id").isNotNull())
    emails = base.select("customer_id", F.concat(F.lit("e:"), email).alias("key")).where(F.length(email) > 0)
    phones = base.select("customer_id", F.concat(F.lit("p:"), phone).alias("key")).where(F.length(phone) >= MIN_PHONE_DIGITS)
    return emails.unionByName(phones)


def shared_contact_clusters(orders: DataFrame) -> DataFrame:
    nodes = orders.select(F.col("customer_id").alias("node"))
    links = contact_keys(orders).select(F.col("customer_id").alias("node"), "key")
    comp = connected_components(nodes, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def shared_contact_clusters_from(spark, d):
    return shared_contact_clusters(read_table(spark, d, "eshop_orders"))


def fraud_ring_report(orders: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per contact cluster of more than one customer: customers, orders, shops, unpaid debt and
    orders at least 30 days past due at the run date, to rank clusters for fraud review."""
    from riskmart import RUN_DATE
    from riskmart.functions.parsing import read_number
    from riskmart.functions.rules import PAID
    from riskmart.plans.orders import distinct_orders, dpd_column

    rings = shared_contact_clusters(orders).where(F.col("cluster_size") > 1)
    o = distinct_orders(orders).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "eshop_id",
        F.when(~F.col("payment_state").eqNullSafe(PAID), read_number(F.col("debt"), "decimal(18,2)")).alias("_open"),
        (dpd_column(as_of or RUN_DATE) >= 30).alias("_late"),
    )
    per_customer = o.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("_open").alias("_open"), F.count_if(F.col("_late")).alias("_late"),
    )
    shops = o.select("customer_id", "eshop_id").where(F.col("eshop_id").isNotNull()).distinct()
    ring_shops = shops.join(rings.select("customer_id", "cluster_id"), "customer_id").groupBy("cluster_id").agg(
        F.count_distinct("eshop_id").alias("shops")
    )
    facts = rings.join(per_customer, "customer_id", "left").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.sum("_open").cast("decimal(20,2)").alias("open_debt"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("bigint").alias("dpd30_orders"),
    )
    return facts.join(ring_shops, "cluster_id", "left").select(
        "cluster_id", "customers", "orders", F.coalesce(F.col("shops"), F.lit(0)).alias("shops"), "open_debt", "dpd30_orders"
    )


def fraud_ring_report_from(spark, d):
    return fraud_ring_report(read_table(spark, d, "eshop_orders"))
