"""Operators against brute force, with values spread over many ranges and one hot key."""

import random
from fractions import Fraction

import pytest

from riskmart.operators.asof import asof_latest
from riskmart.operators.ranged import sums_before
from riskmart.operators.ranking import percentile_rank


def _half_even(x: Fraction, digits: int = 1) -> float:
    scaled = x * 10**digits
    q = scaled.numerator // scaled.denominator
    rem = scaled - q
    if rem > Fraction(1, 2) or (rem == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return q / 10**digits


def test_percentile_rank_examples(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([0, 0, 0, 5, 9, None])], "i int, v int")
    assert [r.p for r in percentile_rank(df, "v", "p").orderBy("i").collect()] == [0.4, 0.4, 0.4, 0.8, 1.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 4])], "i int, v int")
    assert [r.p for r in percentile_rank(df, "v", "p").orderBy("i").collect()] == [0.2, 0.5, 0.8, 1.0]


def test_percentile_rank_matches_brute_force(spark):
    rnd = random.Random(3)
    # A third of the rows share the value 0 (the hot value of inactive cards).
    vals = [0 if rnd.random() < 0.33 else (None if rnd.random() < 0.05 else rnd.randint(-50, 400)) for _ in range(4000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, v int").repartition(13)
    got = {r.i: r.p for r in percentile_rank(df, "v", "p").collect()}
    present = [v for v in vals if v is not None]
    n = len(present)
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            below = sum(1 for x in present if x < v)
            ties = sum(1 for x in present if x == v)
            assert got[i] == _half_even(Fraction(2 * below + ties + 1, 2 * n)), (i, v)


@pytest.mark.parametrize("partitions", [11, None])
def test_asof_latest_matches_brute_force(spark, partitions):
    rnd = random.Random(5)
    refs, probes = [], []
    for rid in range(3000):
        # Customer 1 is hot: a third of all reference rows.
        key = 1 if rnd.random() < 0.33 else rnd.randint(2, 60)
        t = None if rnd.random() < 0.02 else rnd.randint(0, 500)
        refs.append((key, t, rid, f"v{rid}"))
    for pid in range(2000):
        key = None if rnd.random() < 0.02 else (1 if rnd.random() < 0.33 else rnd.randint(2, 70))
        probes.append((pid, key, None if rnd.random() < 0.02 else rnd.randint(0, 500)))
    r = spark.createDataFrame(refs, "k bigint, t bigint, rid bigint, val string")
    p = spark.createDataFrame(probes, "pid bigint, k bigint, t bigint")
    got = {row.pid: row.rid for row in asof_latest(p, r, "k", "t", "rid", ["rid", "val"], ["pid", "k", "t"], partitions=partitions).collect()}
    assert len(got) == len(probes)
    for pid, k, t in probes:
        cands = [(rt, rid) for rk, rt, rid, _ in refs if k is not None and t is not None and rk == k and rt is not None and rt <= t]
        assert got[pid] == (max(cands)[1] if cands else None), (pid, k, t)


def test_sums_before_equal_rows(spark):
    rnd = random.Random(6)
    rows = [(i, rnd.choice([None, "a", "b"]), rnd.randrange(9), rnd.choice([None, 0, 1, 5])) for i in range(300)]
    place = lambda r: (r[1] or "", r[2])
    got = sums_before(spark.createDataFrame(rows, "i int, k string, t int, n int"), ["k", "t"], ["n"], partitions=7).collect()
    assert sorted((r.i, r.n_before) for r in got) == [(r[0], sum(x[3] or 0 for x in rows if place(x) < place(r))) for r in rows]
