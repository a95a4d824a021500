"""Physical plans stay JVM-side and pair rows only through equi-joins."""

import pytest

from riskmart.catalog import QUERIES

# Jobs that execute while being built (streams write, models train, clusters iterate).
EXECUTING = {"validator_run_stream_counts", "order_intake_stream", "telco_score_upsert_stream", "points_state_upsert_stream",
             "shared_contact_clusters", "fraud_ring_report", "default_risk_model", "card_activity_segments"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", sorted(set(QUERIES) - EXECUTING))
def test_plan_has_no_python_or_cartesian_steps(spark, data_root, name):
    df = QUERIES[name](spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, (name, op)


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    from riskmart.plans.orders import migrated_customers
    from riskmart.sources.tables import read_table

    df = migrated_customers(read_table(spark, f"{data_root}/sf0.001", "points_changes"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(description), EqualTo(description" in plan
    assert "ReadSchema: struct<customer_id:bigint,description:string>" in plan
