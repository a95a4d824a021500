"""Customers as persons: those registered twice, those whose contacts pay badly, and prechecked
customers who came back with an order."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions.parsing import read_integer, read_number, read_timestamp
from riskmart.operators.asof import asof_latest
from riskmart.plans import products
from riskmart.plans.clusters import contact_keys
from riskmart.plans.orders import INTERNAL_SHOP, created, distinct_orders, dpd_column
from riskmart.session import checkpoint_root
from riskmart.sources.tables import read_table

#: Largest error left in a customer's risk.
SETTLED = 1e-10
#: Records that may share what is left of a number and still be compared with each other at once.
FEW = 100


# ------------------------------------------------------------------ double registrations

def _one_left_out(c: str) -> Column:
    """A text and all that is left of it without one character.  Texts one edit apart share one."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c))))
    return F.array_distinct(F.concat(F.array(c), shorter))


def duplicate_customers(records: DataFrame) -> DataFrame:
    """Pairs of records (``id``, ``birth_date``, ``personal_id``, ``id_card_no``) of one person.

    The birth dates and one of the two numbers are at most one typing error apart: a character
    added, lost or replaced.  Missing and empty values match nothing.  Records meet on what is left
    of a number.  Where more than ``FEW`` do, they meet on what is left of the birth date as well, so
    neither a placeholder date nor a placeholder number makes candidates of all who have it.
    """
    checkpoint_root(records.sparkSession)
    numbers = ("personal_id", "id_card_no")
    # Five steps read the records; checkpointed, they are only made distinct once.
    r = records.select("id", "birth_date", *numbers).distinct().where("birth_date <> ''").checkpoint()
    of_number = lambda c: r.where(F.col(c) != "").select("id", F.explode(_one_left_out(c)).alias("left"), F.lit(c).alias("number"))
    keys = of_number(numbers[0]).union(of_number(numbers[1])).select("id", F.xxhash64("number", "left").alias("key"))
    # Few keys are shared, so the dates join after the others are gone.
    shared = keys.withColumn("records", F.count("*").over(Window.partitionBy("key"))).where("records > 1")
    born = F.when(F.col("records") > FEW, _one_left_out("birth_date")).otherwise(F.array(F.lit("")))
    keys = shared.join(r.select("id", "birth_date"), "id").select("id", "birth_date", "key", F.explode(born).alias("born")).select("id", "birth_date", F.xxhash64("key", "born").alias("key"))
    pairs = keys.alias("a").join(keys.alias("b"), "key").where("a.id < b.id and levenshtein(a.birth_date, b.birth_date, 1) >= 0")
    pairs = pairs.select(F.col("a.id").alias("id_a"), F.col("b.id").alias("id_b")).distinct()
    side = lambda s: r.select(F.col("id").alias(f"id_{s}"), *[F.nullif(c, F.lit("")).alias(f"{c}_{s}") for c in ("birth_date", *numbers)])
    both = pairs.join(side("a"), "id_a").join(side("b"), "id_b")
    edits = lambda c: F.nullif(F.levenshtein(f"{c}_a", f"{c}_b", 1), F.lit(-1))
    found = both.where(edits("birth_date").isNotNull()).select("id_a", "id_b", edits("personal_id").alias("personal_id_edits"), edits("id_card_no").alias("id_card_edits"))
    return found.where("personal_id_edits is not null or id_card_edits is not null")


# ------------------------------------------------------------------ risk through contacts

def contact_risk_spread(orders: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per customer: the share of late orders, and a risk that also counts those of its contacts.

    An e-mail or phone has the mean risk of its customers; a customer has half its own share of late
    orders and half the mean risk of its e-mails and phones.  Contacts of one customer alone are
    solved at once; the others take Chebyshev steps, each a fixed mix of the last step and what the
    equations still miss, until that is below ``SETTLED``.  A dozen steps do for any table.  Their
    joins are never broadcast, since each step would send its tables through the driver again.
    """
    spark = orders.sparkSession
    work = f"{checkpoint_root(spark)}/contact_risk/{uuid.uuid4().hex}"

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    dpd = distinct_orders(orders).where("customer_id is not null").select("customer_id", dpd_column(as_of).alias("dpd"))
    own = dpd.groupBy("customer_id").agg(F.coalesce(F.try_divide(F.count_if(F.col("dpd") >= 30), F.count("dpd")), F.lit(0.0)).alias("own_risk"))
    has = stored(contact_keys(orders).distinct(), "contacts")
    links = stored(has.join(has.groupBy("key").agg(F.count("*").alias("customers")).where("customers > 1").select("key").hint("merge"), "key"), "links")
    counts = has.groupBy("customer_id").agg(F.count("*").alias("contacts"))
    shared = links.groupBy("customer_id").agg(F.count("*").alias("shared"))
    customers = stored(own.join(counts.hint("merge"), "customer_id", "left").join(shared.hint("merge"), "customer_id", "left").fillna(0, ["contacts", "shared"]), "customers")

    # risk = fixed + weight * (sum of the shared contacts' risks), private contacts being solved.
    weight = 1 / (F.col("contacts") + F.col("shared"))
    start = customers.where("shared > 0").select("customer_id", (F.col("own_risk") * F.col("contacts") * weight).alias("fixed"), weight.alias("weight"), F.col("own_risk").alias("risk"), F.lit(0.0).alias("step"))
    # The steps suit equations whose eigenvalues lie between 1/2 and 1.
    centre, radius, ratio, n = 0.75, 0.25, 0.0, 0
    state = start
    while True:
        means = links.join(state.select("customer_id", "risk").hint("merge"), "customer_id").groupBy("key").agg(F.avg("risk").alias("mean"))
        sums = links.join(means.hint("merge"), "key").groupBy("customer_id").agg(F.sum("mean").alias("sum"))
        missed = F.col("fixed") + F.col("weight") * F.col("sum") - F.col("risk")
        following = radius / centre if n == 0 else 1 / (2 * centre / radius - ratio)
        step = missed / centre if n == 0 else following * ratio * F.col("step") + 2 * following / radius * missed
        state = stored(
            state.join(sums.hint("merge"), "customer_id").select("customer_id", "fixed", "weight", missed.alias("missed"), step.alias("step"), (F.col("risk") + step).alias("risk")), f"step_{n}"
        )
        ratio, n = following, n + 1
        if (state.agg(F.max(F.abs("missed"))).first()[0] or 0.0) < SETTLED:
            break
    return customers.join(state.select("customer_id", "risk").hint("merge"), "customer_id", "left").select("customer_id", "own_risk", F.coalesce("risk", "own_risk").alias("risk"), "contacts")


# ------------------------------------------------------------------ prechecks

def precheck_conversion(prechecks: DataFrame, runs: DataFrame, orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per shop: prechecks, those of known customers, and those followed by an order within 30 days.

    A precheck (``id``, ``eshop_id``, ``matched_customer_id``) takes place at its earliest validator
    run.  It converts if the customer's last order before the end of the 30 days is not older than
    the precheck, so no precheck meets all orders of a busy customer.
    """
    number = read_number(F.trim("precheck_id"))
    at = runs.select(F.when(number == F.floor(number), number).try_cast("bigint").alias("id"), read_timestamp("created_at").alias("at"))
    at = at.where("id is not null and at is not null").groupBy("id").agg(F.min("at").alias("at"))
    p = prechecks.distinct().where(F.col("id").isNotNull() & ~F.col("eshop_id").eqNullSafe(INTERNAL_SHOP)).join(at, "id")
    p = p.select("eshop_id", read_integer(F.trim("matched_customer_id")).alias("customer_id"), "at")
    same = p.groupBy("eshop_id", "customer_id", "at").agg(F.count("*").alias("prechecks"))

    # Each order and precheck once for any shop and once for its own.
    places = F.explode(F.array(F.struct(F.lit(False).alias("here"), F.lit(0).cast("bigint").alias("shop")), F.struct(F.lit(True).alias("here"), F.col("eshop_id").alias("shop"))))
    keyed = lambda df, *more: df.select("*", places.alias("place")).where("customer_id is not null and place.shop is not null").select(F.struct("customer_id", "place").alias("key"), *more)
    placed = keyed(distinct_orders(orders).select("id", "customer_id", "eshop_id", created().alias("moment")), "moment", "id", F.col("moment").alias("ordered"))
    ends = keyed(same.withColumn("moment", F.col("at") + F.expr("interval 720 hours") - F.expr("interval 0.000001 seconds")), "moment", "eshop_id", "at", "prechecks", F.col("place.here").alias("here"))
    last = asof_latest(ends, placed, "key", "moment", "id", ["ordered"], ["eshop_id", "at", "prechecks", "here"], partitions).where("ordered >= at")

    n = lambda where: F.when(where, F.col("prechecks")).otherwise(0)
    kinds = ("prechecks", "known", "converted", "converted_here")
    rows = same.select("eshop_id", "prechecks", n(F.col("customer_id").isNotNull()).alias("known"), F.lit(0).alias("converted"), F.lit(0).alias("converted_here"))
    rows = rows.union(last.select("eshop_id", F.lit(0), F.lit(0), n(~F.col("here")), n(F.col("here"))))
    return rows.groupBy("eshop_id").agg(*[F.sum(k).alias(k) for k in kinds])


def contact_risk_spread_from(spark, d):
    return contact_risk_spread(read_table(spark, d, "eshop_orders"))


def precheck_conversion_from(spark, d):
    return precheck_conversion(products.prechecks(spark, d), read_table(spark, d, "validator_runs"), read_table(spark, d, "eshop_orders"))
