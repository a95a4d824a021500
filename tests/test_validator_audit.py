"""The validator audit on rows made up for the test: odd references, and mostly prechecks."""

from collections import Counter
from decimal import Decimal

from riskmart.plans.validation import validator_audit
from tests.shuffles import rows_shuffled

RUNS = "id long, order_id string, precheck_id string, customer_id string, validator_set_id string, state long, created_at string"
RESULTS = "validator_set_result_id long, validator_slug string, validator_config_id string, result string, fail_action string, computed_attrs string, message string"


def tables(spark, runs, results, orders, shops):
    return (spark.createDataFrame([(i, o, p, c, "7", 2, "2025-01-01") for i, o, p, c in runs], RUNS), spark.createDataFrame([(i, slug, None, "1", None, None, None) for i, slug in results], RESULTS),
            spark.createDataFrame(orders, "id long, eshop_id long"), spark.createDataFrame(shops, "id long, name string"))


def test_audit_of_odd_references(spark):
    runs = [(1, " 10.0 ", None, "5"), (2, "11", "3", "x"), (3, "12", None, "6"), (4, "13", None, "6"), (5, "99", None, "6"), (6, "10.5", None, "6"),
            (7, None, " 4", "7"), (8, "", "", "7"), (9, None, None, None), (9, "10", None, "8"), (9, "10", None, "8"), (9, "11", None, "8"), (None, "10", None, "9"), (None, None, "4", "9")]
    results = [(1, "phone"), (1, "phone"), (7, "phone"), (9, "phone"), (77, "phone"), (None, "phone")]
    orders = [(10, 2), (10, 2), (11, 1), (12, None), (13, 3), (4, 1)]
    shop = {"10.0": "two", "10": "two"}
    want = Counter()
    for i, o, p, c in runs:
        order = (o or "").strip()
        if order != "11":
            run = "order" if order else "precheck" if (p or "").strip() else None
            for slug in [s for k, s in results if k == i and i is not None] or [None]:
                want[i, o, p, run, shop.get(order), Decimal(c) if run == "order" else None, slug] += 1
    audit = validator_audit(*tables(spark, runs, results, orders, [(1, "one"), (2, "two")]))
    got = Counter(tuple(r) for r in audit.select("valset_id", "order_id", "precheck_id", "run", "eshop_name", "customer_id", "validator").collect())
    assert got == want


def test_audit_sends_prechecks_once(spark):
    runs = [(i, str(i) if i % 10 == 0 else None, str(i), None) for i in range(1000)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        audit = validator_audit(*tables(spark, runs, [(1, "phone")], [(0, 2)], [(2, "two")]))
        assert len(runs) <= rows_shuffled(audit) < 1.2 * len(runs)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
