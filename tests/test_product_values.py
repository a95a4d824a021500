"""Values of the data products on small rows made up for the tests."""

import tempfile
from datetime import date

from riskmart import jobs
from riskmart.plans import card_products as C
from riskmart.plans import order_marts as M
from riskmart.sources.sinks import write_delimited

ORDERS = "id bigint, customer_id bigint, eshop_id bigint, tin string, fingerprint_id string, state bigint, state_reason bigint, debt_state bigint"


def _orders(spark):
    rows = [(1, 10, 5, "777", "31", 4, 2, None), (1, 10, 5, "777", "31", 4, 2, None), (2, 11, 1, None, "n/a", 9, None, 3), (3, None, 5, "", None, None, 2, 3)]
    return spark.createDataFrame(rows, ORDERS)


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_customer_identity(spark):
    customers = spark.createDataFrame(
        [(10, "1980-02-01", "800201/0001", "ID1", "2030-01-01", False, True, True)] * 2,  # loaded twice
        "user_ptr_id bigint, birth_date string, personal_id string, id_card_no string, id_card_expiry_date string, is_blocked boolean, is_emergency boolean, is_required_id_card boolean",
    )
    rows = M.order_customer_identity(_orders(spark), customers).collect()
    got = {r.order_ID: r.asDict() for r in rows}
    assert sorted(got) == [1, 2, 3] and len(rows) == 3
    assert got[1] == {"order_ID": 1, "birth_date": "1980-02-01", "cust_RC": "800201/0001", "cust_IC": "777", "id_card_no": "ID1",
                      "id_card_expiry_date": "2030-01-01", "is_blocked": False, "is_emergency": True, "is_required_id_card": True}
    assert set(got[2].values()) == {2, None}
    assert got[3]["cust_IC"] == "" and got[3]["birth_date"] is None


def test_addresses_by_role(spark):
    addresses = spark.createDataFrame(
        [(1, 1, "11000", "Praha", "Dlouhá 1;2"), (1, 1, "11000", "Praha", "Dlouhá 1;2"), (1, 2, "60200", "Brno", "Krátká 3"), (2, 2, "30100", "Plzeň", None), (3, 7, "1", "x", "y")],
        "order_id bigint, type int, zip_code string, normalized_city string, normalized_full_street string",
    )
    got = M.order_address_split(_orders(spark), addresses).select("order_ID", "ba_zip_code", "ba_city", "ba_street", "da_zip_code", "da_city", "da_street")
    assert _bag(got) == [
        (1, "11000", "Praha", "Dlouhá 12", "60200", "Brno", "Krátká 3"),
        (2, None, None, None, "30100", "Plzeň", None),
        (3, None, None, None, None, None, None),
    ]


def test_device_fingerprint(spark):
    computed = spark.createDataFrame([(31, "print", 8), (3, "other", 9)], "id bigint, value string, source_data_id bigint")
    data = spark.createDataFrame([(8, "10.0.0.1", "A;B", "c", "1x1", "none")], "id bigint, local_ips string, user_agent string, cookie string, resolution string, social_leaks string")
    got = M.device_fingerprint(_orders(spark), computed, data).select("order_ID", "footprint", "local_ips", "user_agent", "cookie", "resolution", "social_leaks")
    assert _bag(got) == [(1, "print", "10.0.0.1", "A|B", "c", "1x1", "none"), (2, *[None] * 6), (3, *[None] * 6)]


def test_state_labels(spark):
    states = spark.createDataFrame([(4, "yes", "Paid")], "state bigint, Finished string, state_desc_EN string")
    reasons = spark.createDataFrame([(2, "By customer")], "state_reason bigint, state_reason_desc_EN string")
    debts = spark.createDataFrame([(3, "Vymáháno")], "debt_state bigint, debt_state_CZ string")
    assert _bag(M.order_state_labels(_orders(spark), states, reasons, debts)) == [
        (1, 4, "yes", "Paid", 2, "By customer", None, None),
        (2, 9, None, None, None, None, 3, "Vymáháno"),
        (3, None, None, None, 2, "By customer", 3, "Vymáháno"),
    ]


def test_validator_mart_leaves_out_internal_orders_and_prechecks(spark):
    runs = spark.createDataFrame(
        [(100, "1", None, "10", 2, "set", "t"), (101, "2", None, "11", 2, "set", "t"), (102, "1", "50", "10", 2, "set", "t"),
         (103, "1", "51", "10", 2, "set", "t"), (104, None, "51", None, 3, "set", "t"), (105, None, "50", None, 3, "set", "t"), (106, None, None, None, 3, "set", "t")],
        "id bigint, order_id string, precheck_id string, customer_id string, state bigint, validator_set_id string, created_at string",
    )
    results = spark.createDataFrame(
        [(100, "phone", "91", "ok", "none", "{}", "m"), (100, "geo", "7", "bad", "stop", "{}", None)],
        "validator_set_result_id bigint, validator_slug string, validator_config_id string, result string, fail_action string, computed_attrs string, message string",
    )
    prechecks = spark.createDataFrame([(50, 1, "12"), (51, 5, "13")], "id bigint, eshop_id bigint, matched_customer_id string")
    shops = spark.createDataFrame([(1, "internal"), (5, "Books")], "id bigint, name string")
    mart = M.validator_mart(M.ValidatorMartInputs(runs=runs, results=results, orders=_orders(spark), shops=shops, prechecks=prechecks), "2024-05-06")
    got = [(r.valset_id, r.run, r.eshop_name, None if r.customer_id is None else int(r.customer_id), r.validator, r.rep_date) for r in mart.collect()]
    day = date(2024, 5, 6)
    assert sorted(got, key=repr) == [
        (100, "order", "Books", 10, "geo", day), (100, "order", "Books", 10, "phone", day), (103, "order", "Books", 10, None, day),
        (104, "precheck", "Books", 13, None, day), (106, None, None, None, None, day),
    ]


def test_flags_and_contacts(spark):
    cards = spark.createDataFrame([("p1", "c1"), ("p2", "c2"), (None, "c3")], "UNI_PT_KEY string, CARD_NUM string")
    party = spark.createDataFrame([("p1",), ("p1",), (None,)], "UNI_PT_KEY string")
    card = spark.createDataFrame([("c2",), ("c3",)], "CARD_NUM string")
    contacts = spark.createDataFrame([("p2", "600", "a@b", None, None, "x@y")], "UNI_PT_KEY string, " + ", ".join(f"{c} string" for c in C.CONTACT_COLUMNS))
    owners = spark.createDataFrame([("c1", "1.0"), ("c2", None)], "CARD_NUM string, OWNER_FLAG string")
    e = C.DebitExtracts(cards=cards, transactions=None, current_balances=None, other_products=party, staff=party, insurance=card, contacts=contacts, owners=owners)
    assert _bag(C.product_flags(e)) == [("p1", "c1", "1", "0", "0", "1", "0", "0"), ("p2", "c2", "0", "0", "0", "0", "0", "1"), (None, "c3", "0", "0", "0", "0", "0", "1")]
    got = C.card_contacts(e).select("CARD_NUM", "MOBILE_PHONE_NUM", "CONT_EMAIL_1", "CONT_EMAIL_ADDR", "CITY_NAME", "OWNER_FLAG")
    assert _bag(got) == [("c1", None, None, None, None, "1"), ("c2", "600", "a@b", "x@y", None, "0"), ("c3", None, None, None, None, "0")]


def test_card_portfolio_job(spark):
    folder = tempfile.mkdtemp(prefix="profiles-")
    columns = C.DEBIT_PROFILE_COLUMNS
    debit = [
        {"CARD_NUM": "d1", "UNI_PT_KEY": "p1", "CARD_CLASS_CODE": "DC", "TOTAL_TRN_COUNT": "0", "TOTAL_TRN_AMT": "0"},
        {"CARD_NUM": "d2", "UNI_PT_KEY": "p1", "CARD_CLASS_CODE": "DC", "TOTAL_TRN_COUNT": "0", "TOTAL_TRN_AMT": "0", "CA_BAL": "10000,9",
         "CARD_SEGMENT": "MC_Retail Gold", "CARD_EXPIRY_DATE": "2022-01-01"},
        {"CARD_NUM": "d3", "UNI_PT_KEY": "p2", "CARD_CLASS_CODE": "DC", "TOTAL_TRN_COUNT": "5", "TOTAL_TRN_AMT": "70", "CA_BAL": "500"},
    ]
    write_delimited(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in debit], ", ".join(f"{c} string" for c in columns)), f"{folder}/debit_profile")
    credit = spark.createDataFrame(
        [("p1", "k1", "CC", "20", "900,5", "-12,7", "7.0", "8")],
        "UNI_PT_KEY string, CARD_NUM string, CARD_CLASS_CODE string, TOTAL_TRN_COUNT string, TOTAL_TRN_AMT string, CURRENT_BALANCE string, CARD_ACC_ID string, CONTR_NUM string",
    ).selectExpr("*", "cast(null as string) PRODUCT_TP")
    write_delimited(credit, f"{folder}/credit_profile")
    jobs.run_card_portfolio(spark, folder, f"{folder}/out")
    out = spark.read.option("header", True).option("sep", ";").csv(f"{folder}/out/card_portfolio")
    assert out.columns == [*columns, *C.CREDIT_ONLY, *C.SEGMENT_COLUMNS]
    got = out.select("CARD_NUM", "EXCLUDE_INACTIVE", "TRN_PERCENTILE_RANK", "TRN_AMT_PERCENTILE_RANK", "CARD_COUNT", "CARD_CLASS_COUNT", "WAVE", "WAVE_COUNT", "TRN_BINS", "CA_BAL_BINS", "CURRENT_BALANCE")
    assert _bag(got) == [
        ("d1", "1", "0.4", "0.4", "3", "2", "0", "2", None, None, "0"),
        ("d2", "0", "0.4", "0.4", "3", "2", "2", "2", None, "5001-10000", "0"),
        ("d3", "0", "0.8", "0.8", "1", "1", "0", "1", "4-5", "0.01-500", "0"),
        ("k1", "0", "1.0", "1.0", "3", "2", "0", "2", "16-20", None, "-12"),
    ]
