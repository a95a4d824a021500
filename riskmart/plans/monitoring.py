"""Risk monitoring over orders and the points log: bursts of orders, how well scores separate,
how debts age from month to month, and the history of credit limits.

One customer, e-mail or address may stand behind a large share of all orders, so nothing here
gathers the rows of a key in one task (see ``operators.ranged``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions.parsing import read_date, read_number, read_timestamp
from riskmart.functions.rules import DPD_THRESHOLDS, PAID
from riskmart.operators.choose import last_by
from riskmart.operators.ranged import sums_before, with_previous
from riskmart.plans.orders import created, distinct_orders, dpd_column, external_orders
from riskmart.plans.validation import telco_score
from riskmart.sources.tables import read_table

#: How far back earlier orders count.
VELOCITY_SPAN = "interval 168 hours"
PHONE_DIGITS = 9


def _velocity_keys() -> dict[str, Column]:
    digits = F.regexp_replace("phone", "[^0-9]", "")
    text = lambda c: F.when(c != "", c)
    return {
        "customer_7d": F.col("customer_id").cast("string"),
        "email_7d": text(F.lower(F.trim("email"))),
        "phone_7d": F.when(F.length(digits) >= PHONE_DIGITS, digits),
        "ip_7d": text(F.trim("ip_address")),
    }


def order_velocity(orders: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per order: the other orders of the seven days before it by customer, e-mail, phone and address.

    With all keys and moments in one sorted row, the orders of a key between two moments are the
    difference of two running counts.
    """
    keys = _velocity_keys()
    typed = orders.select("id", created().alias("created_at"), *[k.alias(n) for n, k in keys.items()])
    o = distinct_orders(typed).where("created_at is not null")
    each = o.select("id", "created_at", F.explode(F.array(*[F.struct(F.lit(i).alias("kind"), F.col(n).alias("key")) for i, n in enumerate(keys)])).alias("k")).where("k.key is not null")
    # Each order stands at its own moment, where it counts, and one span earlier, where it only asks.
    both = F.array(
        F.struct(F.col("created_at").alias("moment"), F.lit(1).alias("orders")),
        F.struct((F.col("created_at") - F.expr(VELOCITY_SPAN)).alias("moment"), F.lit(0).alias("orders")),
    )
    counted = sums_before(each.select("id", "k.kind", "k.key", F.inline(both)), ["kind", "key", "moment"], ["orders"], partitions)
    n = F.when(F.col("orders") == 1, F.col("orders_before")).otherwise(-F.col("orders_before"))
    wide = counted.groupBy("id").agg(*[F.sum(F.when(F.col("kind") == i, n)).alias(name) for i, name in enumerate(keys)])
    return o.select("id", "created_at").join(wide, "id", "left").select(F.col("id").alias("order_ID"), "created_at", *keys)


def score_discrimination(orders: DataFrame, bonuses: DataFrame, runs: DataFrame, results: DataFrame, as_of: str = RUN_DATE,
                         partitions: int | None = None) -> DataFrame:
    """Per risk score: how well it tells orders 30 or more days past due from the others.

    ``auc`` is the chance that a late order scores higher than another one, ``ks`` the widest gap
    between the shares of both at or below a score.  Only orders due at least 30 days before the
    run date count.  Orders meet their customer's scores as counts, never one by one.
    """
    due = F.date_add(read_date("due_date"), 30) <= F.lit(as_of).cast("date")
    o = external_orders(orders).where(due).select("id", "customer_id", dpd_column(as_of).alias("dpd")).where("dpd is not null")
    bad, good = F.count_if(F.col("dpd") >= 30).alias("bads"), F.count_if(F.col("dpd") < 30).alias("goods")
    read = lambda c: read_number(F.trim(c), "decimal(38,18)").cast("double")
    pairs = F.array(*[F.struct(F.lit(n).alias("score"), read(c).alias("value")) for n, c in (("credit_PD", "credit_score"), ("fraud_PD", "fraud_score"))])
    values = bonuses.select("customer_id", F.explode(pairs).alias("s")).select("customer_id", "s.*").where("value is not null").distinct()
    by_customer = o.where("customer_id is not null").groupBy("customer_id").agg(bad, good).join(values, "customer_id").select("score", "value", "bads", "goods")
    told = telco_score(runs, results).where("telco_score is not null").select(F.col("order_id").alias("id"), F.col("telco_score").alias("value")).distinct()
    by_order = o.join(told, "id").groupBy("value").agg(bad, good).select(F.lit("telco_score").alias("score"), "value", "bads", "goods")
    counts = by_customer.union(by_order).groupBy("score", "value").agg(F.sum("bads").alias("bads"), F.sum("goods").alias("goods"))

    ran = sums_before(counts, ["score", "value"], ["bads", "goods"], partitions)
    # Three rows: the totals of each score, and what stands before its first value.
    total = ran.groupBy("score").agg(F.sum("bads").alias("b"), F.sum("goods").alias("g"), F.min("bads_before").alias("b0"), F.min("goods_before").alias("g0"))
    placed = ran.join(F.broadcast(total), "score")
    below = F.col("goods_before") - F.col("g0")
    wins = F.sum(F.col("bads").cast("decimal(19,0)") * (2 * below + F.col("goods")).cast("decimal(19,0)")).cast("double")
    gap = F.abs((F.col("bads_before") - F.col("b0") + F.col("bads")) / F.col("b") - (below + F.col("goods")) / F.col("g"))
    both = (F.first("b") > 0) & (F.first("g") > 0)
    found = placed.withColumn("b", F.nullif("b", F.lit(0))).withColumn("g", F.nullif("g", F.lit(0))).withColumn("gap", gap).groupBy("score").agg(
        (F.sum("bads") + F.sum("goods")).alias("cases"), F.sum("bads").alias("bads"),
        F.when(both, wins / 2 / F.first("b") / F.first("g")).alias("auc"), F.when(both, F.max("gap")).alias("ks"),
    )
    names = orders.sparkSession.createDataFrame([("credit_PD",), ("fraud_PD",), ("telco_score",)], "score string")
    return names.join(found, "score", "left").select("score", F.coalesce("cases", F.lit(0)).alias("cases"), F.coalesce("bads", F.lit(0)).alias("bads"), "auc", "ks")


def delinquency_roll_rates(orders: DataFrame, as_of: str = RUN_DATE) -> DataFrame:
    """Per month end: unpaid orders by days-past-due bucket there and at the next month end.

    An order is open from the month end after its creation to the one before its payment.  Orders
    are counted by due date where they open and where they close; running sums of both give the open
    ones of every month, so the rows after the first count follow the calendar, not the orders.
    """
    paid = F.when(F.col("payment_state").eqNullSafe(PAID), read_date("payment_date"))
    o = external_orders(orders).select(F.last_day(created().cast("date")).alias("opens"), read_date("due_date").alias("due"), F.last_day(paid).alias("closes"), "payment_state")
    o = o.where("opens is not null and due is not null").where(~F.col("payment_state").eqNullSafe(PAID) | F.col("closes").isNotNull())
    o = o.where("closes is null or closes > opens").groupBy("due", "opens", "closes").agg(F.count("*").alias("n"))
    moves = o.select("due", F.col("opens").alias("month_end"), F.col("n").alias("opened"), F.lit(0).cast("bigint").alias("closed")).union(
        o.where("closes is not null").select("due", "closes", F.lit(0).cast("bigint"), "n")
    )
    final = F.trunc(F.date_add(F.lit(as_of).cast("date"), 1), "month")  # the day after the last whole month
    months = F.sequence(F.trunc(F.min("month_end"), "month"), F.date_sub(final, 1), F.expr("interval 1 month"))
    span = moves.where(F.col("month_end") < final).groupBy("due").agg(months.alias("months")).select("due", F.explode("months").alias("m")).select("due", F.last_day("m").alias("month_end"))
    moved = span.join(moves.groupBy("due", "month_end").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed")), ["due", "month_end"], "left")
    moved = moved.fillna(0, ["opened", "closed"])
    by_due = "over (partition by due order by month_end)"
    at = moved.select("due", "month_end", F.expr(f"sum(opened - closed) {by_due}").alias("open"), F.expr(f"lead(closed) {by_due}").alias("paid"))
    at = at.where("paid is not null and open > 0").withColumn("next_end", F.last_day(F.date_add("month_end", 1)))

    def bucket(day: str) -> Column:
        late, out = F.datediff(day, "due"), F.lit("0")
        for t in sorted(DPD_THRESHOLDS):
            out = F.when(late >= t, str(t)).otherwise(out)
        return out

    to = F.array(F.struct(bucket("next_end").alias("bucket_to"), (F.col("open") - F.col("paid")).alias("n")), F.struct(F.lit("paid").alias("bucket_to"), F.col("paid").alias("n")))
    rolled = at.select("month_end", bucket("month_end").alias("bucket_from"), F.explode(to).alias("t")).where("t.n > 0")
    rolled = rolled.groupBy("month_end", "bucket_from", "t.bucket_to").agg(F.sum("t.n").alias("orders"))
    return rolled.withColumn("share", F.expr("orders / sum(orders) over (partition by month_end, bucket_from)"))


def credit_limit_periods(changes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each customer's credit-limit history: one row per period of unchanged limit.

    A change starts a period if the one before it is another customer's or has another limit.  The
    running count of starts numbers the periods of all customers in order, so the next period is
    the one with the next number.
    """
    read = changes.select("customer_id", read_timestamp("created_at").alias("at"), "id", read_number(F.trim("price_limit"), "decimal(18,2)").alias("price_limit"))
    read = last_by(read.where("customer_id is not null and at is not null and price_limit is not null"), ["customer_id", "at"], [F.col("id")], ["price_limit"])
    order, same = ["customer_id", "at"], F.struct("customer_id", "price_limit")
    begun = with_previous(read, order, same, "before", partitions).withColumn("starts", (~F.col("before").eqNullSafe(same)).cast("bigint")).drop("before")
    numbered = sums_before(begun, order, ["starts"], partitions).withColumn("period", F.col("starts_before") + F.col("starts"))
    periods = numbered.groupBy("customer_id", "period", "price_limit").agg(F.min("at").alias("valid_from"), F.count("*").alias("changes"))
    following = periods.select("customer_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["customer_id", "period"], "left").select("customer_id", "valid_from", "valid_to", "price_limit", "changes")


def order_velocity_from(spark, d):
    return order_velocity(read_table(spark, d, "eshop_orders"))


def score_discrimination_from(spark, d):
    return score_discrimination(*[read_table(spark, d, t) for t in ("eshop_orders", "credit_bonuses", "validator_runs", "validator_results")])


def delinquency_roll_rates_from(spark, d):
    return delinquency_roll_rates(read_table(spark, d, "eshop_orders"))


def credit_limit_periods_from(spark, d):
    return credit_limit_periods(read_table(spark, d, "points_changes"))
