"""Queries that depend on file order, against a brute-force reading of the Parquet files."""

import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

import pyarrow.parquet as pq
import pytest

from riskmart.catalog import QUERIES

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)$")
INTEGER = re.compile(r"^-?\d+$")
TRN_BANDS = [(3, "1-3"), (5, "4-5"), (10, "6-10"), (15, "11-15"), (20, "16-20"), (30, "21-30"), (45, "31-45"), (60, "46-60"),
             (90, "61-90"), (200, "91-200"), (1000, "200-1000")]
BAL_BANDS = [(500, "0.01-500"), (1000, "501-1000"), (5000, "1000-5000"), (10000, "5001-10000"), (50000, "10001-50000"),
             (100000, "50001-100000"), (1000000, "100001-1000000")]


def rows(d, t):
    return pq.read_table(f"{d}/{t}.parquet").to_pylist()


def num(text):
    return Decimal(text) if text is not None and NUMBER.match(text) else None


def trunc(x):
    return int(x)  # int() of a Decimal truncates toward zero


def band(v, bands, top):
    if v is None or v <= 0:
        return None
    for edge, label in bands:
        if v <= edge:
            return label
    return top


class Brute:
    def __init__(self, d):
        self.debit, self.credit = rows(d, "debit_cards"), rows(d, "credit_cards")
        self.balances = {}
        for r in rows(d, "account_balances"):  # file order
            v = num(r["SRC_ID"])
            if v is None:
                continue
            key = str(trunc(v))
            if key not in self.balances:
                self.balances[key] = (None if r["CA_BAL"] is None else r["CA_BAL"].replace(",", "."), r["CURR_ACC_ID"])
        self.trn = defaultdict(lambda: defaultdict(lambda: [None, None]))
        for r in rows(d, "card_trn_totals"):
            if r["CARD_NUM"] is None:
                continue
            n = int(r["TRN_COUNT"]) if r["TRN_COUNT"] is not None and INTEGER.match(r["TRN_COUNT"]) else None
            a = num(None if r["TRN_AMT"] is None else r["TRN_AMT"].replace(",", "."))
            a = None if a is None else a.quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
            for tp in ("TOTAL", r["TRN_TP"]):
                slot = self.trn[r["CARD_NUM"]][tp]
                if n is not None:
                    slot[0] = (slot[0] or 0) + n
                if a is not None:
                    slot[1] = (slot[1] or 0) + a

    def n_of(self, card):
        return self.trn[card]["TOTAL"][0] or 0 if card in self.trn else 0

    def b_of(self, account):
        text = self.balances.get(account, (None, None))[0]
        v = num(text)
        return 0 if v is None else trunc(v)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = f"{data_root}/{request.param}"
    return d, Brute(d)


def test_current_balance_per_account(spark, case):
    d, b = case
    got = {r.SRC_ID: (r.CA_BAL, r.CURR_ACC_ID) for r in QUERIES["current_balance_per_account"](spark, d).collect()}
    assert got == b.balances


def test_inactive_cards(spark, case):
    d, b = case
    flags = defaultdict(int)
    for r in b.debit:
        if r["CARD_NUM"] is not None:
            hit = r["CARD_CLASS_CODE"] == "DC" and b.n_of(r["CARD_NUM"]) == 0 and b.b_of(r["PRIMARY_ACCOUNT"]) < 10000
            flags[r["CARD_NUM"]] |= int(hit)
    for r in b.credit:
        if r["CARD_NUM"] is not None:
            n = int(r["TOTAL_TRN_COUNT"]) if r["TOTAL_TRN_COUNT"] and INTEGER.match(r["TOTAL_TRN_COUNT"]) else None
            flags[r["CARD_NUM"]] |= int(r["CARD_CLASS_CODE"] == "DC" and n == 0)
    got = {r.CARD_NUM: r.EXCLUDE_INACTIVE for r in QUERIES["inactive_cards"](spark, d).collect()}
    assert got == {k: str(v) for k, v in flags.items()}


def test_balance_bands_and_band_matrix(spark, case):
    d, b = case
    expected, matrix = {}, Counter()
    for r in b.debit:
        if r["CARD_NUM"] is not None and r["CARD_NUM"] not in expected:
            bal = b.b_of(r["PRIMARY_ACCOUNT"])
            expected[r["CARD_NUM"]] = (bal, band(bal, BAL_BANDS, "1000000+"))
            matrix[(band(b.n_of(r["CARD_NUM"]), TRN_BANDS, "1000+"), band(bal, BAL_BANDS, "1000000+"))] += 1
    for r in b.credit:
        if r["CARD_NUM"] is not None and r["CARD_NUM"] not in expected:
            expected[r["CARD_NUM"]] = (0, None)
    got = {r.CARD_NUM: (r.CA_BAL, r.CA_BAL_BINS) for r in QUERIES["balance_bands"](spark, d).collect()}
    assert got == expected
    got_matrix = {(r.TRN_BINS, r.CA_BAL_BINS): r.cards for r in QUERIES["band_matrix"](spark, d).collect()}
    assert got_matrix == dict(matrix)


def test_debit_profile_core(spark, case):
    d, b = case
    expected = Counter()
    for r in b.debit:
        bal, acc = b.balances.get(r["PRIMARY_ACCOUNT"], (None, None))
        t = b.trn.get(r["CARD_NUM"], {})
        profile = []
        for tp in ("TOTAL", "01_pos_trn", "02_atm_trn", "03_net_trn", "04_order_trn"):
            n, a = t.get(tp, (None, None)) if t else (None, None)
            profile += [n or 0, str(trunc(a)) if a is not None else "0"]
        expected[tuple(r.values()) + (acc, bal) + tuple(profile)] += 1
    got = Counter(tuple(r) for r in QUERIES["debit_profile_core"](spark, d).collect())
    assert got == expected


def test_party_portfolio_summary(spark, case):
    d, b = case
    cards, credit, accounts = defaultdict(set), defaultdict(set), defaultdict(set)
    classes = {}
    for r in b.debit:
        if r["UNI_PT_KEY"] is not None and r["CARD_NUM"] is not None:
            cards[r["UNI_PT_KEY"]].add(r["CARD_NUM"])
            classes.setdefault(r["CARD_NUM"], (r["CARD_CLASS_CODE"], r["PRIMARY_ACCOUNT"]))
        if r["UNI_PT_KEY"] is not None and r["PRIMARY_ACCOUNT"] is not None:
            accounts[r["UNI_PT_KEY"]].add(r["PRIMARY_ACCOUNT"])
    for r in b.credit:
        if r["UNI_PT_KEY"] is not None and r["CARD_NUM"] is not None:
            credit[r["UNI_PT_KEY"]].add(r["CARD_NUM"])
    parties = {r["UNI_PT_KEY"] for r in b.debit + b.credit if r["UNI_PT_KEY"] is not None}
    expected = {}
    for p in parties:
        own = cards.get(p, set())
        inactive = sum(1 for c in own if classes[c][0] == "DC" and b.n_of(c) == 0 and b.b_of(classes[c][1]) < 10000)
        expected[p] = (len(own), len(credit.get(p, set())), sum(b.n_of(c) for c in own),
                       sum(b.b_of(a) for a in accounts.get(p, set())), inactive)
    got = {r.UNI_PT_KEY: (r.debit_cards, r.credit_cards, r.debit_transactions, int(r.current_balance), r.inactive_debit_cards)
           for r in QUERIES["party_portfolio_summary"](spark, d).collect()}
    assert got == expected
