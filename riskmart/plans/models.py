"""Learned scores: the chance an order ends 30+ days past due, and behavioural card segments.

Both are Spark ML estimators over features built with DataFrame expressions; training and
scoring are distributed, and no rows pass through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart import RUN_DATE
from riskmart.functions.parsing import read_date, read_number, read_timestamp
from riskmart.functions.rules import CHANNELS, PAID, days_past_due
from riskmart.plans.cards import all_card_measures, card_transactions
from riskmart.plans.orders import INTERNAL_SHOP, distinct_orders, shop_history
from riskmart.sources.tables import read_table

TRAIN_BEFORE = "2025-07-01"
LATE_DAYS = 30


def order_features(orders: DataFrame, bonuses: DataFrame, histories: DataFrame) -> DataFrame:
    """One row per order with numeric features known at order time (no payment fields)."""
    o = distinct_orders(orders).where(F.col("eshop_id").isNotNull() & (F.col("eshop_id") != INTERNAL_SHOP))
    ts = read_timestamp(F.col("created_at"))
    base = o.select(
        "id", "customer_id", "eshop_id", "due_date", "payment_date", "payment_state", ts.alias("created"),
        read_number(F.col("total_price"), "decimal(18,2)").cast("double").alias("price"),
        F.when(F.col("type") == "1", 1.0).when(F.col("type") == "2", 0.0).otherwise(0.5).alias("is_new"),
        F.length(F.trim(F.col("email"))).cast("double").alias("email_len"),
        (F.col("email") != F.lower(F.trim(F.col("email")))).cast("double").alias("email_untidy"),
        (F.col("name") == F.upper(F.col("name"))).cast("double").alias("name_caps"),
    )
    scores = bonuses.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.avg(read_number(F.trim(F.col("fraud_score")), "double")).alias("fraud_p"),
        F.avg(read_number(F.trim(F.col("credit_score")), "double")).alias("credit_p"),
        F.count(F.lit(1)).alias("score_rows"),
    )
    hist = shop_history(histories).select(
        "customer_id", F.col("total_spending").cast("double").alias("spend"),
        F.col("transaction_count").cast("double").alias("shop_trn"),
        (F.col("eshop_cust_type") == "existing").cast("double").alias("existing_shopper"),
    )
    f = base.join(scores, "customer_id", "left").join(hist, "customer_id", "left")
    return f.select(
        "id", "eshop_id", "created", "due_date", "payment_date", "payment_state",
        F.coalesce("price", F.lit(0.0)).alias("price"),
        "is_new",
        F.coalesce("email_len", F.lit(0.0)).alias("email_len"),
        F.coalesce("email_untidy", F.lit(0.0)).alias("email_untidy"),
        F.coalesce("name_caps", F.lit(0.0)).alias("name_caps"),
        F.coalesce("fraud_p", F.lit(-1.0)).alias("fraud_p"),
        F.coalesce("credit_p", F.lit(-1.0)).alias("credit_p"),
        F.coalesce(F.col("score_rows").cast("double"), F.lit(0.0)).alias("score_rows"),
        F.coalesce("spend", F.lit(-1.0)).alias("spend"),
        F.coalesce("shop_trn", F.lit(-1.0)).alias("shop_trn"),
        F.coalesce("existing_shopper", F.lit(-1.0)).alias("existing_shopper"),
        F.hour("created").cast("double").alias("hour"),
        F.dayofweek("created").cast("double").alias("dow"),
    )


FEATURES = ["price", "is_new", "email_len", "email_untidy", "name_caps", "fraud_p", "credit_p", "score_rows",
            "spend", "shop_trn", "existing_shopper", "hour", "dow"]


def labelled(features: DataFrame, as_of: str) -> DataFrame:
    """Orders due at least 30 days before the run date, labelled 1 when 30+ days past due."""
    due = read_date(F.col("due_date"))
    cutoff = _dt.date.fromisoformat(as_of) - _dt.timedelta(days=LATE_DAYS)
    end_known = (F.col("payment_state") != PAID) | F.col("payment_state").isNull() | read_date(F.col("payment_date")).isNotNull()
    dpd = days_past_due(due, read_date(F.col("payment_date")), F.col("payment_state"), as_of)
    return features.where((due <= F.lit(cutoff)) & end_known).withColumn("label", (dpd >= LATE_DAYS).cast("double"))


def default_risk_model(orders: DataFrame, bonuses: DataFrame, histories: DataFrame, as_of: str = RUN_DATE,
                       train_before: str = TRAIN_BEFORE, seed: int = 7) -> DataFrame:
    """Train on orders created before ``train_before``; score the later ones."""
    data = labelled(order_features(orders, bonuses, histories), as_of)
    split = F.lit(f"{train_before} 00:00:00").cast("timestamp_ntz")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(data.where(F.col("created") < split))
    holdout = assembler.transform(data.where(F.col("created") >= split))
    model = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=3, stepSize=0.05, seed=seed).fit(train)
    scored = model.transform(holdout)
    return scored.select(F.col("id").alias("order_ID"), vector_to_array("probability")[1].alias("p_dpd30"))


def default_risk_labels(orders: DataFrame, bonuses: DataFrame, histories: DataFrame, as_of: str = RUN_DATE,
                        train_before: str = TRAIN_BEFORE) -> DataFrame:
    """(order_ID, label) of the scored orders, for measuring the model."""
    data = labelled(order_features(orders, bonuses, histories), as_of)
    split = F.lit(f"{train_before} 00:00:00").cast("timestamp_ntz")
    return data.where(F.col("created") >= split).select(F.col("id").alias("order_ID"), "label")


SEGMENT_FEATURES = ["log_trn", "log_amt", "log_balance", "tenure_years"] + [f"{p.lower()}_share" for _, p in CHANNELS]


def card_activity_segments(debit: DataFrame, credit: DataFrame, trn: DataFrame, balances: DataFrame,
                           k: int = 6, as_of: str = RUN_DATE, seed: int = 11) -> DataFrame:
    """K-means segments of cards by activity, channel mix, balance and tenure."""
    measures = all_card_measures(debit, credit, trn, balances)
    mix = card_transactions(trn).select("CARD_NUM", "_TOTAL_n", *[f"_{p}_n" for _, p in CHANNELS])
    opened = debit.select("CARD_NUM", "ACCOUNT_OPEN_DATE").unionByName(credit.select("CARD_NUM", "ACCOUNT_OPEN_DATE")).where(
        F.col("CARD_NUM").isNotNull()
    ).groupBy("CARD_NUM").agg(F.min(read_date(F.col("ACCOUNT_OPEN_DATE"))).alias("opened"))
    run_date = F.lit(_dt.date.fromisoformat(as_of))
    total = F.col("_TOTAL_n")
    f = measures.join(mix, "CARD_NUM", "left").join(opened, "CARD_NUM", "left").select(
        "CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE",
        F.log1p(F.greatest(F.coalesce(F.col("n").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_trn"),
        F.log1p(F.greatest(F.coalesce(F.col("a").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amt"),
        F.log1p(F.greatest(F.coalesce(F.col("b").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
        F.coalesce(F.datediff(run_date, F.col("opened")) / 365.25, F.lit(0.0)).alias("tenure_years"),
        *[F.coalesce(F.when(total > 0, F.col(f"_{p}_n") / total), F.lit(0.0)).alias(f"{p.lower()}_share") for _, p in CHANNELS],
    )
    vec = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw").transform(f)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model.transform(scaled).select("CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "segment", *SEGMENT_FEATURES)


def default_risk_model_from(spark, d):
    return default_risk_model(read_table(spark, d, "eshop_orders"), read_table(spark, d, "credit_bonuses"), read_table(spark, d, "shop_histories"))


def card_activity_segments_from(spark, d):
    t = [read_table(spark, d, n, with_position=n == "account_balances") for n in ("debit_cards", "credit_cards", "card_trn_totals", "account_balances")]
    return card_activity_segments(*t)
