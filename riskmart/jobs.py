"""Batch jobs that store their outputs.

Each job reads the landing tables of one data folder, and replaces its outputs in full, so a
rerun after a stop leaves the same content as an uninterrupted run.

    python -m riskmart order-intake      --data DIR --out DIR
    python -m riskmart card-trn-intake   --data DIR --out DIR
    python -m riskmart validator-audit   --data DIR --out DIR --as-of YYYY-MM-DD
    python -m riskmart debit-profile     --data DIR --out DIR
    python -m riskmart debit-profile-extracts --data EXTRACTS_DIR --out DIR
    python -m riskmart card-portfolio    --data EXTRACTS_DIR --out DIR
    python -m riskmart order-mart        --data DIR --out DIR [--as-of DATE] [--extracts DIR]
    python -m riskmart validator-mart    --data DIR --out DIR [--as-of DATE] [--extracts DIR]
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Observation, SparkSession
from pyspark.sql import functions as F

from riskmart.plans import audits, cards, orders, validation
from riskmart.sources.csv import read_extract_csv, typed
from riskmart.sources.sinks import replace_table, write_delimited
from riskmart.sources.tables import read_table


def run_order_intake(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Typed orders to ``orders``, unreadable rows (with the failing column) to ``quarantine``."""
    valid, quarantine = orders.order_intake(read_table(spark, data_dir, "eshop_orders"))
    seen_valid, seen_bad = Observation("valid"), Observation("quarantined")
    replace_table(valid.observe(seen_valid, F.count(F.lit(1)).alias("rows")), f"{out_dir}/orders")
    replace_table(quarantine.observe(seen_bad, F.count(F.lit(1)).alias("rows")), f"{out_dir}/quarantine")
    return {"valid": seen_valid.get["rows"], "quarantined": seen_bad.get["rows"]}


def run_card_trn_intake(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Typed transaction rows to ``transactions``, invalid rows unchanged to ``quarantine``;
    returns the counts of rows read, valid and quarantined."""
    valid, quarantine = cards.card_trn_intake(read_table(spark, data_dir, "card_trn_totals"))
    seen_valid, seen_bad = Observation("valid"), Observation("quarantined")
    replace_table(valid.observe(seen_valid, F.count(F.lit(1)).alias("rows")), f"{out_dir}/transactions")
    replace_table(quarantine.observe(seen_bad, F.count(F.lit(1)).alias("rows")), f"{out_dir}/quarantine")
    v, q = seen_valid.get["rows"], seen_bad.get["rows"]
    return {"read": v + q, "valid": v, "quarantined": q}


def _today() -> str:
    """The run date of jobs that are given none."""
    return date.today().isoformat()


def run_validator_audit(spark: SparkSession, data_dir: str, out_dir: str, as_of: str | None = None) -> None:
    """Replace the stored validator audit table for run date ``as_of``."""
    t = {n: read_table(spark, data_dir, n) for n in ("validator_runs", "validator_results", "eshop_orders", "eshops")}
    audit = validation.validator_audit(t["validator_runs"], t["validator_results"], t["eshop_orders"], t["eshops"], as_of or _today())
    replace_table(audit, f"{out_dir}/validator_audit")


def run_debit_profile(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Write the debit profile as a ';'-separated file with a header and its extract audit
    next to it; returns the audit counts."""
    d, t = read_table(spark, data_dir, "debit_cards"), read_table(spark, data_dir, "card_trn_totals")
    b = read_table(spark, data_dir, "account_balances", with_position=True)
    write_delimited(cards.debit_profile_core(d, t, b), f"{out_dir}/debit_profile")
    audit = audits.debit_extract_audit(d, t, b)
    replace_table(audit, f"{out_dir}/debit_extract_audit")
    return spark.read.parquet(f"{out_dir}/debit_extract_audit").first().asDict()


def run_debit_profile_extracts(spark: SparkSession, extracts_dir: str, out_dir: str) -> dict[str, int]:
    """The full 47-column debit profile from a delivery of ';' extract files (one subfolder per
    extract), written as a ';'-separated file with a header.

    Returns the extract report: card rows, distinct cards, parties and CIFs, how many rows carry
    each flag, and how many found no average balance."""
    from riskmart.plans.card_products import CARD_FLAGS, PARTY_FLAGS, debit_profile, read_debit_extracts

    profile = debit_profile(read_debit_extracts(spark, extracts_dir))
    write_delimited(profile, f"{out_dir}/debit_profile")
    flags = [n for _, n in PARTY_FLAGS + CARD_FLAGS] + ["OWNER_FLAG"]
    written = spark.read.option("header", True).option("sep", ";").csv(f"{out_dir}/debit_profile")
    report = written.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("CARD_NUM").alias("cards"), F.count_distinct("UNI_PT_KEY").alias("parties"),
        F.count_distinct("CIF").alias("cifs"), F.count_if(F.col("SRC_ID").isNull()).alias("balance_unmatched"),
    )
    return audits.flag_coverage(written, flags).first().asDict() | report.first().asDict()


def run_card_portfolio(spark: SparkSession, extracts_dir: str, out_dir: str) -> None:
    """Stack the debit and credit profiles (';' files in the subfolders ``debit_profile``, as the
    debit profile job writes it, and ``credit_profile``), clean and segment them, and write the
    portfolio as a ';'-separated file with a header."""
    from riskmart.plans.card_products import PROFILE_TYPES, card_portfolio

    debit, credit = (typed(read_extract_csv(spark, f"{extracts_dir}/{name}"), PROFILE_TYPES) for name in ("debit_profile", "credit_profile"))
    write_delimited(card_portfolio(debit, credit), f"{out_dir}/card_portfolio")


def _optional_tables(spark: SparkSession, folder: str | None, names) -> dict:
    """Tables of ``folder`` that exist, by name (``<name>.parquet``); none without a folder."""
    if not folder:
        return {}
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {n: read_table(spark, folder, n) for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{n}.parquet"))}


ORDER_EXTRACTS = ["customers", "addresses", "fingerprints", "fingerprint_data", "order_states", "state_reasons", "debt_states", "run_states"]
VALIDATOR_EXTRACTS = ["configs", "prechecks", "run_states", "result_codes", "fail_actions"]


def run_order_mart(spark: SparkSession, data_dir: str, out_dir: str, as_of: str | None = None, extracts_dir: str | None = None) -> None:
    """Replace the stored order mart; extracts (customers, addresses, fingerprints, codebooks)
    are read from ``extracts_dir`` when present there."""
    from riskmart.plans.order_marts import OrderMartInputs, order_mart

    t = {n: read_table(spark, data_dir, n) for n in ("eshop_orders", "eshops", "order_goods", "credit_bonuses", "shop_histories",
                                                    "points_changes", "validator_runs", "validator_results")}
    inputs = OrderMartInputs(
        orders=t["eshop_orders"], shops=t["eshops"], goods=t["order_goods"], bonuses=t["credit_bonuses"], histories=t["shop_histories"],
        changes=t["points_changes"], runs=t["validator_runs"], results=t["validator_results"],
        **_optional_tables(spark, extracts_dir, ORDER_EXTRACTS),
    )
    replace_table(order_mart(inputs, as_of or _today()), f"{out_dir}/order_mart")


def run_validator_mart(spark: SparkSession, data_dir: str, out_dir: str, as_of: str | None = None, extracts_dir: str | None = None) -> None:
    """Replace the stored validator mart; configurations, prechecks and codebooks are read
    from ``extracts_dir`` when present there."""
    from riskmart.plans.order_marts import ValidatorMartInputs, validator_mart

    inputs = ValidatorMartInputs(
        runs=read_table(spark, data_dir, "validator_runs"), results=read_table(spark, data_dir, "validator_results"),
        orders=read_table(spark, data_dir, "eshop_orders"), shops=read_table(spark, data_dir, "eshops"),
        **_optional_tables(spark, extracts_dir, VALIDATOR_EXTRACTS),
    )
    replace_table(validator_mart(inputs, as_of or _today()), f"{out_dir}/validator_mart")


JOBS = {
    "order-intake": run_order_intake,
    "card-trn-intake": run_card_trn_intake,
    "validator-audit": run_validator_audit,
    "debit-profile": run_debit_profile,
    "debit-profile-extracts": run_debit_profile_extracts,
    "card-portfolio": run_card_portfolio,
    "order-mart": run_order_mart,
    "validator-mart": run_validator_mart,
}
