"""Stored-output jobs: a rerun replaces outputs with identical content; counts add up."""

import tempfile

from riskmart import jobs


def _rows(spark, path):
    return sorted(map(tuple, spark.read.parquet(path).collect()), key=repr)


def test_order_intake_rerun_is_identical(spark, data_root):
    d, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="intake-")
    first = jobs.run_order_intake(spark, d, out)
    valid, bad = _rows(spark, f"{out}/orders"), _rows(spark, f"{out}/quarantine")
    second = jobs.run_order_intake(spark, d, out)
    assert first == second
    assert _rows(spark, f"{out}/orders") == valid and _rows(spark, f"{out}/quarantine") == bad
    distinct_ids = spark.read.parquet(f"{d}/eshop_orders.parquet").select("id").distinct().count()
    assert first["valid"] + first["quarantined"] == distinct_ids
    assert {r.failed_column for r in spark.read.parquet(f"{out}/quarantine").collect()} <= {"created_at", "total_price", "created_at,total_price"}


def test_card_trn_intake_counts(spark, data_root):
    d, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="trn-")
    counts = jobs.run_card_trn_intake(spark, d, out)
    assert counts["read"] == spark.read.parquet(f"{d}/card_trn_totals.parquet").count()
    assert counts["valid"] == spark.read.parquet(f"{out}/transactions").count()
    assert counts["quarantined"] == spark.read.parquet(f"{out}/quarantine").count()


def test_validator_audit_job_replaces_table(spark, data_root):
    d, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="audit-")
    jobs.run_validator_audit(spark, d, out, "2026-01-15")
    first = _rows(spark, f"{out}/validator_audit")
    jobs.run_validator_audit(spark, d, out, "2026-01-15")
    assert _rows(spark, f"{out}/validator_audit") == first


def test_debit_profile_file_round_trip(spark, data_root):
    from riskmart.plans import cards
    from riskmart.sources.csv import read_extract_csv
    from riskmart.sources.tables import read_table

    d, out = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="profile-")
    counts = jobs.run_debit_profile(spark, d, out)
    assert counts["card_rows"] == spark.read.parquet(f"{d}/debit_cards.parquet").count()
    written = read_extract_csv(spark, f"{out}/debit_profile/*.csv", empty_as_null=False)
    expected = cards.debit_profile_core(read_table(spark, d, "debit_cards"), read_table(spark, d, "card_trn_totals"),
                                        read_table(spark, d, "account_balances", with_position=True))
    as_text = expected.select(*[expected[c].cast("string").alias(c) for c in expected.columns])
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, as_text.collect()), key=repr)
