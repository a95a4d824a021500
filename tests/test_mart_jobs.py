"""Mart jobs over landing tables plus an extracts folder equal the in-memory products."""

import tempfile

from riskmart import jobs
from riskmart.plans import products


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_mart_jobs_read_extracts_folder(spark, data_root):
    d = f"{data_root}/sf0.001"
    extracts = tempfile.mkdtemp(prefix="extracts-")
    orders, validators = products.order_mart_inputs(spark, d), products.validator_mart_inputs(spark, d)
    tables = {n: getattr(orders, n) for n in ("customers", "addresses", "fingerprints", "fingerprint_data", "order_states", "state_reasons", "debt_states", "run_states")}
    tables |= {n: getattr(validators, n) for n in ("configs", "result_codes", "fail_actions", "prechecks")}
    for name, df in tables.items():
        df.write.parquet(f"{extracts}/{name}.parquet")
    out = tempfile.mkdtemp(prefix="marts-")
    jobs.run_order_mart(spark, d, out, "2026-01-15", extracts)
    jobs.run_validator_mart(spark, d, out, "2026-01-15", extracts)
    assert _bag(spark.read.parquet(f"{out}/order_mart")) == _bag(products.order_mart_from(spark, d))
    assert _bag(spark.read.parquet(f"{out}/validator_mart")) == _bag(products.validator_mart_from(spark, d))
