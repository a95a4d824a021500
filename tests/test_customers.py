"""Double registrations, contact risk and prechecks against plain Python, on rows made up for the tests."""

import random
from datetime import datetime, timedelta

import numpy as np

from riskmart.plans.customers import contact_risk_spread, duplicate_customers, precheck_conversion
from tests.shuffles import rows_shuffled


def edits(a, b):
    if not a or not b:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1] if row[-1] <= 1 else None


def test_typing_errors_against_all_pairs(spark):
    draw = random.Random(6)
    rows = []
    for i in range(160):
        new = [draw.choice(["0000-00-00", f"19{draw.randrange(50, 99)}-0{draw.randrange(1, 9)}-11"]), draw.choice([None, "", "000000000", f"{draw.randrange(10**9):09}"]), f"{draw.randrange(10**6)}"]
        if i > 40 and draw.random() < 0.6:
            new = list(draw.choice(rows)[1:])
            for c in range(3):
                at = draw.randrange(10)
                if new[c] and draw.random() < 0.7:
                    new[c] = new[c][:at] + draw.choice(["", "7", new[c][at:at + 1] + "7"]) + new[c][at + 1:]
        rows.append((i, *new))
    records = spark.createDataFrame(rows, "id long, birth_date string, personal_id string, id_card_no string")
    want = [(a[0], b[0], edits(a[2], b[2]), edits(a[3], b[3])) for a in rows for b in rows if a[0] < b[0] and edits(a[1], b[1]) is not None]
    want = [w for w in want if w[2:] != (None, None)]
    assert sorted(map(tuple, duplicate_customers(records.union(records.limit(3))).collect()), key=str) == sorted(want, key=str)
    assert len(want) > 60


def test_few_keys_for_different_numbers(spark):
    draw = random.Random(9)
    rows = [(i, f"19{draw.randrange(50, 99)}-0{draw.randrange(1, 9)}-11", f"{draw.randrange(10**10):010}", f"{draw.randrange(10**9):09}") for i in range(500)]
    rows += [(1000 + i, *values) for i, *values in rows[:5]]
    records = spark.createDataFrame(rows, "id long, birth_date string, personal_id string, id_card_no string")
    found = duplicate_customers(records)
    assert 0 < rows_shuffled(found) < 100 * len(rows)
    # As with large tables: a record has 11 keys of one number and 10 of the other, and sends them once.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_shuffled(duplicate_customers(records)) < 30 * len(rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_records_that_share_an_id(spark):
    # Made-up records: two values under one id, an id that is missing, and birth dates that are missing or empty.
    rows = [(1, "1990-01-01", "0123456789", None), (1, "1950-05-05", "9876543210", "55"), (2, "1990-01-01", "012345678", "77"), (2, "1950-05-06", "9876543210", "5"),
            (None, "1990-01-01", "0123456789", "77"), (3, None, "0123456789", "77"), (4, "", "0123456789", "77")]
    records = spark.createDataFrame(rows, "id long, birth_date string, personal_id string, id_card_no string")
    assert sorted(map(tuple, duplicate_customers(records).collect()), key=str) == [(1, 2, 0, 1), (1, 2, 1, None)]
    assert duplicate_customers(records.limit(0)).count() == 0


def test_placeholder_number_of_many(spark):
    draw = random.Random(10)
    rows = [(i, f"19{draw.randrange(50, 99)}-{draw.randrange(1, 13):02}-{draw.randrange(1, 29):02}", "000000000", draw.choice([None, "77", "78", "991"])) for i in range(300)]
    want = [(a[0], b[0], 0, edits(a[3], b[3])) for a in rows for b in rows if a[0] < b[0] and edits(a[1], b[1]) is not None]
    found = duplicate_customers(spark.createDataFrame(rows, "id long, birth_date string, personal_id string, id_card_no string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert want


def test_contact_risk_solves_its_equations(spark):
    draw = random.Random(7)
    rows = [(i, draw.choice([1, None, *range(40)]), draw.choice([None, " A@x ", "a@X", *[f"m{k}" for k in range(30)]]), draw.choice(["12", "600 700 800", *[f"60000000{k}" for k in range(10)]]), draw.random() < 0.4) for i in range(120)]
    orders = spark.createDataFrame([(i, c, e, p, "2025-01-01", "2025-03-01" if late else "2025-01-01", "2") for i, c, e, p, late in rows],
                                   "id long, customer_id long, email string, phone string, due_date string, payment_date string, payment_state string")
    who = sorted({c for _, c, *_ in rows if c is not None})
    own = np.array([np.mean([late for _, c, _, _, late in rows if c == w]) for w in who])
    clean = lambda e, p: {("e", e.strip().lower()) if e else None, ("p", p.replace(" ", "")) if len(p) > 8 else None} - {None}
    keys = [set().union(*[clean(e, p) for _, c, e, p, _ in rows if c == w]) for w in who]
    names = sorted(set().union(*keys))
    has = np.array([[n in k for n in names] for k in keys], float)
    mean = (has / np.maximum(has.sum(1, keepdims=True), 1)) @ (has / has.sum(0)).T
    half = np.where(has.sum(1) > 0, 0.5, 0)
    risk = np.linalg.solve(np.eye(len(who)) - half[:, None] * mean, (1 - half) * own)
    got = sorted(contact_risk_spread(orders).collect())
    assert [(r.customer_id, r.contacts) for r in got] == [(w, len(k)) for w, k in zip(who, keys)]
    assert np.allclose([r.own_risk for r in got], own) and np.allclose([r.risk for r in got], risk, atol=1e-9, rtol=0)
    assert contact_risk_spread(orders.limit(0)).count() == 0


def test_contact_risk_broadcasts_no_table(spark):
    # Made-up orders: neighbours share an e-mail.
    rows = [(i, i // 2, f"m{i // 3}", None, "2025-01-01", "2025-03-01" if i % 5 else "2025-01-01", "2") for i in range(60)]
    orders = spark.createDataFrame(rows, "id long, customer_id long, email string, phone string, due_date string, payment_date string, payment_state string")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        assert contact_risk_spread(orders).count() == 30
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_prechecks_of_a_busy_customer(spark):
    draw = random.Random(8)
    start, month = datetime(2025, 1, 1), timedelta(hours=720)
    when = lambda: start + timedelta(hours=24 * draw.randrange(150))
    orders = [(i, draw.choice([1, 1, 2, 3, None]), draw.choice([1, 2, 3, None]), when()) for i in range(25)]
    checks = [(i, draw.choice([1, 2, 3, None]), draw.choice([" 1", "2", "3", "x", None]), when()) for i in range(200)]
    runs = [(f" {i}.0" if i % 2 else str(i), str(t + timedelta(hours=k))) for i, _, _, t in checks for k in (0, 5)] + [("7.4", "2020-01-01 00:00:00"), (None, "x")]
    want = {}
    for _, shop, customer, t in checks:
        if shop != 1:
            c = int(customer) if customer not in ("x", None) else None
            later = [s for _, o, s, m in orders if c is not None and o == c and t <= m < t + month]
            row = want.setdefault(shop, [0, 0, 0, 0])
            for k, yes in enumerate((True, c is not None, bool(later), shop is not None and shop in later)):
                row[k] += yes
    got = precheck_conversion(
        spark.createDataFrame([c[:3] for c in checks] * 2, "id long, eshop_id long, matched_customer_id string"),
        spark.createDataFrame(runs, "precheck_id string, created_at string"),
        spark.createDataFrame([(*o[:3], str(o[3])) for o in orders], "id long, customer_id long, eshop_id long, created_at string"), partitions=5)
    assert {r[0]: list(r[1:]) for r in got.collect()} == want
