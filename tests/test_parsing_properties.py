"""Text readers against plain-Python readings of generated strings.

Digits mean the ASCII digits 0-9: other Unicode digits are not numbers in landing text.
"""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskmart.functions.parsing import integer_text, read_comma_number, read_date, read_integer, read_number, read_timestamp

ALPHABET = st.sampled_from(list("0123456789-+.,: T eZ"))
texts = st.one_of(st.none(), st.text(ALPHABET, max_size=12), st.from_regex(r"\A-?[0-9]{1,6}([.,][0-9]{1,4})?\Z"))
dates = st.one_of(st.text(ALPHABET, max_size=10), st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"))
stamps = st.from_regex(r"\A[0-9]{4}-(0[0-9]|1[0-3])-[0-3][0-9][ T][0-2][0-9]:[0-5][0-9]:[0-6][0-9](\.[0-9]{1,6})?(Z|[+-][0-9][0-9]:[0-9][0-9])?\Z")


def py_number(t):
    return Decimal(t) if t is not None and re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t) else None


def py_date(t):
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def py_timestamp(t):
    m = re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?", t or "")
    if not m:
        return None
    try:
        day = dt.date.fromisoformat(m.group(1))
        frac = (m.group(5) or "0")[:6].ljust(6, "0")
        return dt.datetime(day.year, day.month, day.day, int(m.group(2)), int(m.group(3)), int(m.group(4)), int(frac))
    except ValueError:
        return None


def _run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=30, max_size=60))
def test_numbers(spark, values):
    got = _run(spark, values, lambda c: read_number(c))
    assert got == [None if py_number(v) is None else py_number(v).quantize(Decimal("1e-10"), ROUND_HALF_UP) for v in values]
    commas = _run(spark, values, lambda c: read_comma_number(c))
    assert commas == [None if v is None or py_number(v.replace(",", ".")) is None
                      else py_number(v.replace(",", ".")).quantize(Decimal("1e-10"), ROUND_HALF_UP) for v in values]
    ints = _run(spark, values, read_integer)
    assert ints == [int(v) if v is not None and re.fullmatch(r"-?[0-9]+", v) else None for v in values]
    ids = _run(spark, values, integer_text)
    assert ids == [None if py_number(v) is None else str(int(py_number(v))) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(dates, min_size=30, max_size=60))
def test_dates(spark, values):
    assert _run(spark, values, read_date) == [py_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(stamps, min_size=30, max_size=60))
def test_timestamps(spark, values):
    assert _run(spark, values, read_timestamp) == [py_timestamp(v) for v in values]


def test_a_final_newline_is_not_read(spark):
    row = spark.createDataFrame([("2024-01-02\n", "2024-01-02 03:04:05\n", "12\n")], "d string, t string, n string")
    assert row.select(read_date("d"), read_timestamp("t"), read_number("n"), read_integer("n"), read_comma_number("n")).first() == (None,) * 5


def test_year_zero_is_no_date(spark):
    row = spark.createDataFrame([("0000-01-01", "0000-01-01T00:00:00")], "d string, t string")
    assert row.select(read_date("d"), read_timestamp("t")).first() == (None, None)
