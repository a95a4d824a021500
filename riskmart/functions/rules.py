"""Business rules of the order and card marts, as Column expressions.

The constant tables below must equal the business definitions exactly; they are stated in
natural order, as the business wrote them.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmart.functions.parsing import read_date, read_number

# ---------------------------------------------------------------- orders

# Order type codes -> customer type.
CUSTOMER_TYPES = {"1": "New", "2": "Existing"}

# Fraud grade cut-offs on the fraud probability: A below the first, B below the second,
# C below the third, D up to and including the last; above it no grade.
FRAUD_GRADE_EDGES = [("A", "0.0362794291", "<"), ("B", "0.0738265435", "<"), ("C", "0.12", "<"), ("D", "1", "<=")]

# Cumulative delinquency thresholds in days past due.
DPD_THRESHOLDS = [1, 4, 10, 20, 30, 60, 90]

# Payment state meaning "paid": the delinquency clock stops at the payment date.
PAID = "2"

# Marker the old application wrote on points changes of migrated customers.
MIGRATION_MARKER = "Migrace zákazníka ze staré aplikace HC Lymet"

# Non-merchandise order lines: codes matching one of these whole-code patterns, or equal to
# one of the listed codes, are shipping, discounts, fees or coupons.
NON_MERCHANDISE_PATTERNS = [
    r"[0-9]{5}",
    r"[0-9]{2}",
    r".DAR.*",
    r".AKCE.*",
    r".*KUPNAJISTO.*",
    r".*LYMET.*",
    r".*kupnajisto.*",
    r".*lymet.*",
    r"S2P.*",
    r".*MALL.*",
]
NON_MERCHANDISE_CODES = ["POSTOVNE", "POJISTNE", "DOPRAVA", "S2OSOBNE", "SLEVA", "DELIVERY", "BALNE", "PRIPLATKY", "110054"]

# Validator-set stages whose outcome is reported per order, in output order.
STAGES = ["CUSTOMER_CREATED", "FIRST_ORDER_APPROVING", "SECOND_ORDER_APPROVING", "ADDED_ID_CARD_DATA", "ADDED_PERSONAL_ID"]
APPROVING_STAGES = ["FIRST_ORDER_APPROVING", "SECOND_ORDER_APPROVING"]
CANCELLED_RUN_STATE = 5
PHONE_VALIDATOR = "phone-04"
PHONE_CONFIGS = ["91", "92"]
ADDRESS_VALIDATOR = "address-06"
ERROR_RESULT = "8"
FAILED_RESULT = "2"

# ---------------------------------------------------------------- cards

# Card-transaction channels: transaction type code -> output column prefix.
CHANNELS = [("01_pos_trn", "POS"), ("02_atm_trn", "ATM"), ("03_net_trn", "NET"), ("04_order_trn", "ORDER")]

# Card segments eligible for the Mastercard replacement waves.
WAVE_SEGMENTS = [
    "MC_Retail Standard",
    "MC_Retail Gold",
    "MC_Retail Maestro",
    "MC_Retail Other",
    "MC_Business Standard",
    "MC_Business Gold",
    "MC_Business Other",
]
# Replacement waves by card expiry date: (wave, from inclusive, to exclusive).
WAVES = [
    ("5", None, "2021-07-01"),
    ("1", "2021-07-01", "2022-01-01"),
    ("2", "2022-01-01", "2022-10-01"),
    ("3", "2022-10-01", "2024-07-01"),
    ("4", "2024-07-01", "2025-04-01"),
]
NO_WAVE = "0"

# Activity bands of the total transaction count, right-closed: (upper edge, label).
TRN_BANDS = [
    (3, "1-3"), (5, "4-5"), (10, "6-10"), (15, "11-15"), (20, "16-20"), (30, "21-30"),
    (45, "31-45"), (60, "46-60"), (90, "61-90"), (200, "91-200"), (1000, "200-1000"), (None, "1000+"),
]
# Bands of the truncated current-account balance, right-closed: (upper edge, label).
BALANCE_BANDS = [
    (500, "0.01-500"), (1000, "501-1000"), (5000, "1000-5000"), (10000, "5001-10000"),
    (50000, "10001-50000"), (100000, "50001-100000"), (1000000, "100001-1000000"), (None, "1000000+"),
]
# Cards with no transactions and a balance below this are excluded as inactive.
INACTIVE_BALANCE_LIMIT = 10000
DEBIT_CLASS = "DC"
CREDIT_CLASS = "CC"


def customer_type(order_type: Column) -> Column:
    out = F.lit(None).cast("string")
    for code, label in reversed(list(CUSTOMER_TYPES.items())):
        out = F.when(order_type == code, label).otherwise(out)
    return out


def fraud_grade(score_text: Column) -> Column:
    """Grade A-D of a fraud probability text; unreadable, non-finite or above 1 gives NULL."""
    p = read_number(F.trim(score_text), "decimal(38,18)")
    out = F.lit(None).cast("string")
    for grade, edge, op in reversed(FRAUD_GRADE_EDGES):
        bound = F.lit(Decimal(edge)).cast("decimal(38,18)")
        out = F.when((p < bound) if op == "<" else (p <= bound), grade).otherwise(out)
    return out


def days_past_due(due_date: Column, payment_date: Column, payment_state: Column, as_of: str) -> Column:
    """Days from due date to payment (paid orders) or to the run date, floored at 0.

    Dates are the typed ones; NULL when a needed date is missing.
    """
    end = F.when(payment_state == PAID, payment_date).otherwise(F.lit(_dt.date.fromisoformat(as_of)))
    d = F.datediff(end, due_date)
    return F.when(d < 0, F.lit(0)).otherwise(d)


def dpd_flags(dpd: Column) -> list[Column]:
    return [F.when(dpd >= t, "1").otherwise("0").alias(f"DPD{t}") for t in DPD_THRESHOLDS]


def order_dpd(due_text: Column, payment_text: Column, payment_state: Column, as_of: str) -> Column:
    return days_past_due(read_date(due_text), read_date(payment_text), payment_state, as_of)


def is_merchandise(code: Column) -> Column:
    """True for order lines that are goods: code present and not a non-merchandise code."""
    pattern = "^(?:" + "|".join(f"(?:{p})" for p in NON_MERCHANDISE_PATTERNS) + ")$"
    return code.isNotNull() & ~code.rlike(pattern) & ~code.isin(NON_MERCHANDISE_CODES)


def expiry_wave(segment: Column, expiry_text: Column) -> Column:
    e = read_date(expiry_text)
    eligible = segment.isin(WAVE_SEGMENTS)
    out = F.lit(NO_WAVE)
    for wave, lo, hi in reversed(WAVES):
        cond = eligible & (e < F.lit(_dt.date.fromisoformat(hi)))
        if lo is not None:
            cond = cond & (e >= F.lit(_dt.date.fromisoformat(lo)))
        out = F.when(cond, wave).otherwise(out)
    return out


def right_closed_band(value: Column, bands) -> Column:
    """Label of the right-closed band ``(previous edge, edge]`` holding value; <= 0 or NULL gives NULL."""
    out = F.lit(None).cast("string")
    for edge, label in reversed(bands):
        cond = value > 0 if edge is None else value <= edge
        out = F.when((value > 0) & cond, label).otherwise(out)
    return out


def transaction_band(count: Column) -> Column:
    return right_closed_band(count, TRN_BANDS)


def balance_band(balance: Column) -> Column:
    return right_closed_band(balance, BALANCE_BANDS)
