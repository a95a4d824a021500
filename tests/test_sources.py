"""Extract reading and file-order choices."""

import os
import tempfile

from riskmart.plans.cards import current_balance_per_account
from riskmart.sources.csv import read_extract_csv
from riskmart.sources.tables import read_table


def test_extract_reader_skips_long_and_pads_short_lines(spark):
    folder = tempfile.mkdtemp(prefix="extract-")
    with open(os.path.join(folder, "part1.csv"), "w", encoding="utf-8") as f:
        f.write('k;a;b\n1;x;y\n2;x\n3;x;y;z\n4;"p;q;r"\r\n\n')
    with open(os.path.join(folder, "part2.csv"), "w", encoding="utf-8") as f:
        f.write('k;a;b\n5;"";0012\n')
    rows = {r.k: (r.a, r.b) for r in read_extract_csv(spark, folder).collect()}
    assert rows == {"1": ("x", "y"), "2": ("x", None), "4": ("p;q;r", None), "5": (None, "0012")}
    assert read_extract_csv(spark, folder, columns=["b"]).columns == ["b"]
    kept = {r.k: r.a for r in read_extract_csv(spark, folder, empty_as_null=False).collect()}
    assert kept["5"] == "" and kept["2"] == "x"


def test_current_balance_takes_first_row_in_file_order(spark):
    folder = tempfile.mkdtemp(prefix="balances-")
    # Made-up balances: account 7 twice (first '10,5'), account 12 written three ways.
    rows = [("7", "10,5", "a1"), ("0012", "1,0", "a2"), ("7", "99,0", "a3"), ("12.0", "2,0", "a4"), ("x", "5", "a5"), ("12", None, "a6")]
    spark.createDataFrame(rows, "SRC_ID string, CA_BAL string, CURR_ACC_ID string").coalesce(1).write.parquet(f"{folder}/account_balances.parquet")
    got = {r.SRC_ID: (r.CA_BAL, r.CURR_ACC_ID) for r in current_balance_per_account(read_table(spark, folder, "account_balances", with_position=True)).collect()}
    assert got == {"7": ("10.5", "a1"), "12": ("1.0", "a2")}


def test_extract_reader_missing_tokens_and_typed_columns(spark):
    from riskmart.sources.csv import typed

    folder = tempfile.mkdtemp(prefix="extract-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write("k;n;d\n1;NA;2024-02-29\n2;12;null\n3;nan;29.02.2024\n4;x;2023-02-29\n")
    df = read_extract_csv(spark, folder)
    assert {r.k: r.n for r in df.collect()} == {"1": None, "2": "12", "3": None, "4": "x"}
    kept = {r.k: r.n for r in read_extract_csv(spark, folder, empty_as_null=False).collect()}
    assert kept["1"] == "NA"
    t = typed(df, {"n": "bigint", "d": "date"})
    import datetime as dt

    assert {r.k: (r.n, r.d) for r in t.collect()} == {"1": (None, dt.date(2024, 2, 29)), "2": (12, None), "3": (None, None), "4": (None, None)}


def test_join_matching_nulls_is_opt_in(spark):
    from riskmart.operators.choose import join_matching_nulls

    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    assert sorted(map(tuple, join_matching_nulls(left, right, "k").collect()), key=repr) == sorted([("a", 1, 10), (None, 2, 20)], key=repr)
    assert sorted(map(tuple, left.join(right, "k", "left").collect()), key=repr) == sorted([("a", 1, 10), (None, 2, None)], key=repr)


def test_flag_coverage(spark):
    from riskmart.plans.audits import flag_coverage

    df = spark.createDataFrame([("1", "0"), ("1", "1"), ("0", None)], "a string, b string")
    assert tuple(flag_coverage(df, ["a", "b"]).first()) == (2, 1)


def test_table_duplicates_tells_null_from_empty_and_keeps_positions_apart(spark):
    from riskmart.plans.audits import table_duplicates

    rows = [("k", None, "a"), ("k", "", "a"), ("k", "a", None), ("k", "a", None), (None, None, None), (None, None, None), ("m", "x", "y")]
    assert tuple(table_duplicates("t", spark.createDataFrame(rows, "k string, a string, b string")).first()) == ("t", 7, 5, 1)
