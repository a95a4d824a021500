"""Monitoring queries with one customer behind a third of all rows, over several ranges."""

import random
from datetime import datetime, timedelta

from riskmart.plans.monitoring import credit_limit_periods, order_velocity, score_discrimination
from tests.shuffles import rows_shuffled

START = datetime(2024, 1, 1)
ORDERS = "id bigint, customer_id bigint, email string, phone string, ip_address string, created_at string, eshop_id bigint, due_date string, payment_date string, payment_state string"


def test_velocity_of_a_busy_customer(spark):
    draw = random.Random(2)
    # Whole hours, so that many orders are exactly seven days apart or at the same moment.
    rows = [(i, 1 if i % 3 == 0 else i % 50, " A@x.cz " if i % 2 else "a@X.cz", "12 345", None, START + timedelta(hours=draw.randrange(900))) for i in range(600)]
    orders = spark.createDataFrame([(*r[:5], str(r[5]), 2, None, None, None) for r in rows], ORDERS)
    week = timedelta(days=7)
    before = lambda i, key: sum(key(o) == key(rows[i]) and rows[i][5] - week <= o[5] < rows[i][5] for o in rows)
    got = order_velocity(orders.union(orders.limit(5)), partitions=7).collect()
    assert sorted(tuple(r) for r in got) == [(i, r[5], before(i, lambda o: o[1]), before(i, lambda o: 0), None, None) for i, r in enumerate(rows)]


def test_velocity_of_orders_without_keys(spark):
    # Made-up orders: keys that are missing, empty or too short, a repeated row, and moments that cannot be read.
    rows = [(1, None, "", "12 34", " ", "2024-01-08 00:00:00"), (2, 7, " A@x ", "600 700 800", "::1", "2024-01-01 00:00:00"), (3, 7, "a@X", "600700800", "::1 ", "2024-01-08 00:00:00.000001"),
            (4, 7, "a@x", None, None, "2024-01-08T00:00:00Z"), (4, 7, "a@x", None, None, "2024-01-08T00:00:00Z"), (5, 7, "a@x", None, None, None), (6, 7, "a@x", None, None, "soon"), (None, 7, "a@x", None, None, "2024-01-02 00:00:00")]
    orders = spark.createDataFrame([(*r, 2, None, None, None) for r in rows], ORDERS)
    got = {r.order_ID: tuple(r[2:]) for r in order_velocity(orders, partitions=5).collect()}
    assert got == {1: (None,) * 4, 2: (0, 0, 0, 0), 3: (2, 2, 0, 0), 4: (2, 2, None, None), None: (None,) * 4}
    assert order_velocity(orders.limit(0)).count() == 0


def test_velocity_sends_each_key_a_few_times(spark):
    rows = [(i, i % 90, f"m{i % 80}", f"{600000000 + i % 70}", f"10.0.0.{i % 60}", str(START + timedelta(minutes=97 * i)), 2, None, None, None) for i in range(500)]
    assert 0 < rows_shuffled(order_velocity(spark.createDataFrame(rows, ORDERS), partitions=4)) < 5 * 4 * len(rows)


def test_scores_against_all_pairs(spark):
    draw = random.Random(3)
    late = [draw.random() < 0.3 for _ in range(200)]
    customer = [0 if i % 3 == 0 else i for i in range(200)]
    orders = spark.createDataFrame([(i, customer[i], None, None, None, None, 2, "2024-01-01", "2024-03-01" if late[i] else "2024-01-01", "2") for i in range(200)], ORDERS)
    given = [(c, str(draw.randrange(9) / 10 + 0.2 * late[c]), "x") for c in set(customer) for _ in range(2)]
    bonuses = spark.createDataFrame(given, "customer_id bigint, credit_score string, fraud_score string")
    runs = spark.createDataFrame([], "id bigint, order_id string, state bigint")
    results = spark.createDataFrame([], "validator_set_result_id bigint, validator_slug string, validator_config_id string, computed_attrs string")
    got = {r.score: r for r in score_discrimination(orders, bonuses, runs, results, partitions=5).collect()}
    cases = {(i, float(s)) for i in range(200) for c, s, _ in given if c == customer[i]}
    bad, good = ([s for i, s in cases if late[i] == k] for k in (True, False))
    auc = sum((b > g) + 0.5 * (b == g) for b in bad for g in good) / len(bad) / len(good)
    ks = max(abs(sum(b <= t for b in bad) / len(bad) - sum(g <= t for g in good) / len(good)) for t in bad + good)
    found = got["credit_PD"]
    assert (found.cases, found.bads) == (len(cases), len(bad)) and abs(found.auc - auc) < 1e-12 and abs(found.ks - ks) < 1e-12
    assert [tuple(got[n]) for n in ("fraud_PD", "telco_score")] == [("fraud_PD", 0, 0, None, None), ("telco_score", 0, 0, None, None)]


def test_limit_periods_across_ranges(spark):
    draw = random.Random(4)
    rows = [(1 if i % 3 == 0 else i % 20, i, START + timedelta(hours=draw.randrange(400)), draw.choice(["5000", "5000.00", " 7000", "x"])) for i in range(500)]
    changes = spark.createDataFrame([(c, i, str(t), p) for c, i, t, p in rows], "customer_id bigint, id bigint, created_at string, price_limit string")
    last = {(c, t): float(p) for c, i, t, p in rows if p != "x"}
    want = []
    for (c, t), limit in sorted(last.items()):
        if want and want[-1][0] == c and want[-1][3] == limit:
            want[-1][4] += 1
            continue
        if want and want[-1][0] == c:
            want[-1][2] = t
        want.append([c, t, None, limit, 1])
    got = credit_limit_periods(changes, partitions=6).collect()
    assert sorted([r.customer_id, r.valid_from, r.valid_to, float(r.price_limit), r.changes] for r in got) == want
