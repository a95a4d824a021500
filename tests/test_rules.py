"""Edge cases of the column rules, with hand-derived expected values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from riskmart.functions import json as J
from riskmart.functions.parsing import integer_text, order_number, read_date, read_integer, read_money, read_timestamp
from riskmart.functions.rules import balance_band, expiry_wave, fraud_grade, is_merchandise, order_dpd, transaction_band
from riskmart.plans.orders import category_level_columns


def _col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_fraud_grade_edges(spark):
    values = ["-1", "0.0362794291", "0.0738265435", "0.12", "1", "1.01", "x", "NaN", " 0.05 ", "", None, "0.0362794290"]
    assert _col(spark, values, fraud_grade) == ["A", "B", "C", "D", "D", None, None, None, "B", None, None, "A"]


def test_timestamp_shapes(spark):
    values = ["2023-01-01 10:11:12", "2023-01-01T10:11:12+01:00", "2023-01-01 10:11:12.123456", "2023-01-01 10:11:12.123456+00:00",
              "2023-02-30 10:00:00", "", None, "01.02.2023 10:00:00", "2023-01-01", "2023-01-01 10:11:12Z", " 2023-01-01 10:11:12"]
    got = _col(spark, values, read_timestamp)
    assert got[:4] == [dt.datetime(2023, 1, 1, 10, 11, 12), dt.datetime(2023, 1, 1, 10, 11, 12),
                       dt.datetime(2023, 1, 1, 10, 11, 12, 123456), dt.datetime(2023, 1, 1, 10, 11, 12, 123456)]
    assert got[4:] == [None, None, None, None, None, dt.datetime(2023, 1, 1, 10, 11, 12), None]
    assert _col(spark, ["2023-01-01 10:11:12.1234567"], lambda c: read_timestamp(c, 6)) == [None]


def test_dates_numbers_and_ids(spark):
    assert _col(spark, ["2024-02-29", "2023-02-29", "0000-00-00", "21.01.2023", "2023-1-5"], read_date) == [
        dt.date(2024, 2, 29), None, None, None, None]
    assert _col(spark, ["12", "-3", "1.5", " 4", "", "+7"], read_integer) == [12, -3, None, None, None, None]
    assert _col(spark, ["12.5", "12.345", "12,5", "-1", "1e3"], read_money) == [Decimal("12.50"), None, None, Decimal("-1.00"), None]
    assert _col(spark, ["0012.0", "12", "12.9", "-0012.7", "abc", ""], integer_text) == ["12", "12", "12", "-12", None, None]
    assert _col(spark, [" 11000000008", "12.5", "-12.5", "None", "N/A", "-", "abc", ""], order_number) == [
        11000000008, 13, -13, None, None, None, None, None]


def test_delinquency_days(spark):
    df = spark.createDataFrame(
        [("2021-01-10", "2021-01-05", "2"), ("2021-01-10", None, "1"), ("2021-01-10", None, None), ("2021-01-10", "", "2"),
         ("0000-00-00", None, "1"), ("2021-01-10", "15.01.2021", "2")],
        "due string, paid string, state string",
    )
    got = [r[0] for r in df.select(order_dpd(F.col("due"), F.col("paid"), F.col("state"), "2021-02-09")).collect()]
    assert got == [0, 30, 30, None, None, None]


def test_merchandise_codes(spark):
    dropped = ["12", "12345", "XDAR1", "XAKCE", "S2PX", "SMALL", "xKUPNAJISTOx", "lymet", "DOPRAVA", "110054", None]
    kept = ["123", "AB12X", "DAR1", "small", "110055", "1234", "123456", "sleva", "LM00474A"]
    assert _col(spark, dropped, is_merchandise) == [False] * len(dropped)
    assert _col(spark, kept, is_merchandise) == [True] * len(kept)


def test_category_levels_examples(spark):
    df = spark.createDataFrame([("{a,b}",), ("{a}",), ("{}",), (None,), ("{x;y,z}",)], "t string")
    got = [tuple(r) for r in df.select(*category_level_columns(F.col("t"))).collect()]
    assert got == [("a", "b", "", "", ""), ("a}", "", "", "", ""), ("}", "", "", "", ""), (None,) * 5, ("x|y", "z", "", "", "")]


def test_bands(spark):
    assert _col(spark, [0, 3, 4, 200, 201, 1000, 1001, None, -2], transaction_band, "bigint") == [
        None, "1-3", "4-5", "91-200", "200-1000", "200-1000", "1000+", None, None]
    assert _col(spark, [-5, 0, 500, 501, 1000, 1001, 1000001], balance_band, "bigint") == [
        None, None, "0.01-500", "501-1000", "501-1000", "1000-5000", "1000000+"]


def test_expiry_waves(spark):
    dates = ["2021-06-30", "2021-07-01", "2022-01-01", "2025-03-31", "2025-04-01", None, "30.06.2021"]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(dates)], "i int, e string")
    got = [r[0] for r in df.orderBy("i").select(expiry_wave(F.lit("MC_Retail Gold"), F.col("e"))).collect()]
    assert got == ["5", "1", "2", "4", "0", "0", "0"]
    other = df.select(expiry_wave(F.lit("MC_Retail Standard "), F.col("e"))).collect()
    assert {r[0] for r in other} == {"0"}


def test_json_kinds(spark):
    docs = ['{"a":{"value":12.5}}', '{"a":{"value":"12"}}', '{"a":{"value":true}}', '{"a":{"value":null}}', '{"a":1', None, '{"a":{"value":-2.5}}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, d string").orderBy("i")
    doc = J.parse(F.col("d"))
    got = [tuple(r) for r in df.select(J.number(doc, "$.a.value"), J.string(doc, "$.a.value"), J.boolean(doc, "$.a.value")).collect()]
    assert got == [(Decimal(13), None, None), (None, "12", None), (None, None, True), (None, None, None), (None, None, None),
                   (None, None, None), (Decimal(-3), None, None)]
