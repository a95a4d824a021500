"""Contact clusters against a brute-force union-find; the risk model against held-out labels."""

import collections

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from riskmart.plans import models
from riskmart.plans.clusters import contact_keys, shared_contact_clusters
from riskmart.sources.tables import read_table

ORDER_SCHEMA = "id bigint, customer_id bigint, email string, phone string"


def _union_find(nodes, keys):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for c, k in keys:
        by_key[k].append(c)
    for cs in by_key.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for n in nodes:
        comps[find(n)].append(n)
    return {n: (min(v), len(v)) for v in comps.values() for n in v}


def test_clusters_link_through_chains(spark):
    # Made-up contacts: 1-2 share an e-mail (case and padding differ), 2-3 share a phone
    # written differently, 4 has a short phone that must not link, 5 has no contacts.
    rows = [
        (1, 1, " A@x.test", None), (2, 2, "a@x.test", "+420 111 222 333"), (3, 3, None, "420111222333"),
        (4, 4, "", "12345"), (5, 4, None, "12345"), (6, 5, None, None), (7, None, "a@x.test", None),
        (8, 6, "Ž@x.test", None), (9, 7, "ž@x.test", None),
    ]
    orders = spark.createDataFrame(rows, ORDER_SCHEMA)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in shared_contact_clusters(orders).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2)}


def test_clusters_match_union_find_on_tables(spark, sf_dir):
    orders = read_table(spark, sf_dir, "eshop_orders")
    nodes = {r.customer_id for r in orders.select("customer_id").distinct().collect() if r.customer_id is not None}
    keys = [(r.customer_id, r.key) for r in contact_keys(orders).collect()]
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in shared_contact_clusters(orders).collect()}
    assert got == _union_find(nodes, keys)


def test_default_risk_model_ranks_holdout(spark, sf_dir):
    o, b, h = (read_table(spark, sf_dir, n) for n in ("eshop_orders", "credit_bonuses", "shop_histories"))
    scored = models.default_risk_model(o, b, h)
    labels = models.default_risk_labels(o, b, h)
    joined = scored.join(labels, "order_ID")
    assert scored.count() == labels.count() == joined.count()
    assert joined.where("p_dpd30 < 0 or p_dpd30 > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_dpd30", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_long_chain_settles(spark):
    # Made-up chain: customer i shares an e-mail with i + 1, 300 links long, in shuffled ids.
    import random

    ids = list(range(1000, 1301))
    random.Random(2).shuffle(ids)
    rows = []
    for i in range(300):
        rows.append((2 * i, ids[i], f"link{i}@x.test", None))
        rows.append((2 * i + 1, ids[i + 1], f"link{i}@x.test", None))
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in shared_contact_clusters(spark.createDataFrame(rows, ORDER_SCHEMA)).collect()}
    assert set(got.values()) == {(1000, 301)}


def test_card_segments_cover_every_card(spark, sf_dir):
    from pyspark.sql import functions as F

    seg = models.card_activity_segments_from(spark, sf_dir)
    cards = (spark.read.parquet(f"{sf_dir}/debit_cards.parquet").select("CARD_NUM")
             .unionByName(spark.read.parquet(f"{sf_dir}/credit_cards.parquet").select("CARD_NUM"))
             .where("CARD_NUM is not null").distinct().count())
    assert seg.count() == seg.select("CARD_NUM").distinct().count() == cards
    sizes = {r.segment: r["count"] for r in seg.groupBy("segment").count().collect()}
    assert set(sizes) <= set(range(6)) and len(sizes) >= 3
    means = seg.groupBy("segment").agg(F.avg("log_trn").alias("m")).collect()
    assert max(r.m for r in means) - min(r.m for r in means) > 0.5


def test_fraud_ring_report_matches_brute_force(spark, sf_dir):
    import datetime as dt
    import re
    from decimal import Decimal

    from riskmart.plans.clusters import fraud_ring_report

    orders = read_table(spark, sf_dir, "eshop_orders")
    nodes = {r.customer_id for r in orders.select("customer_id").distinct().collect() if r.customer_id is not None}
    keys = [(r.customer_id, r.key) for r in contact_keys(orders).collect()]
    comp = _union_find(nodes, keys)
    seen, per = set(), collections.defaultdict(lambda: [0, None, 0, set()])

    def day(t):
        try:
            return dt.date.fromisoformat(t) if t and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t) else None
        except ValueError:
            return None

    for r in orders.collect():
        if r.id in seen or r.customer_id is None:
            continue
        seen.add(r.id)
        cid, size = comp[r.customer_id]
        if size < 2:
            continue
        acc = per[cid]
        acc[0] += 1
        if r.payment_state != "2" and r.debt is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", r.debt):
            acc[1] = (acc[1] or Decimal(0)) + Decimal(r.debt).quantize(Decimal("0.01"))
        due = day(r.due_date)
        end = day(r.payment_date) if r.payment_state == "2" else dt.date(2026, 1, 15)
        if due is not None and end is not None and max((end - due).days, 0) >= 30:
            acc[2] += 1
        if r.eshop_id is not None:
            acc[3].add(r.eshop_id)
    sizes = collections.Counter(c for c, s in comp.values() if s > 1)
    expected = {c: (sizes[c], per[c][0], len(per[c][3]), per[c][1], per[c][2]) for c in sizes}
    got = {r.cluster_id: (r.customers, r.orders, r.shops, r.open_debt, r.dpd30_orders) for r in fraud_ring_report(orders).collect()}
    assert got == expected
