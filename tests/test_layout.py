"""Bucketed layout: same results, and the run-result join needs no shuffle."""

import tempfile

from riskmart.catalog import QUERIES
from riskmart.sources.layout import bucket_landing_tables


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_bucketed_tables_give_same_results_without_shuffling_the_join(spark, data_root):
    d = f"{data_root}/sf0.001"
    db = "landing_" + tempfile.mktemp(prefix="", dir="").replace("-", "_").replace(".", "_")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bucket_landing_tables(spark, d, db, buckets=4)
        for name in ("telco_score", "validator_failure_rates", "transaction_profile", "balance_bands", "validator_audit"):
            assert _bag(QUERIES[name](spark, f"catalog:{db}")) == _bag(QUERIES[name](spark, d)), name
        plan = QUERIES["telco_score"](spark, f"catalog:{db}")._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
