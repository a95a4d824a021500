"""Order-side rules on small hand-built rows (all values are made up for the test)."""

from decimal import Decimal

from riskmart.plans import orders as O
from riskmart.plans import validation as V

RUNS = "id bigint, order_id string, precheck_id string, customer_id string, validator_set_id string, validator_set_slug string, state bigint, created_at string"
RESULTS = "validator_set_result_id bigint, validator_slug string, validator_config_id string, result string, fail_action string, computed_attrs string, message string"


def test_phone_scores_and_consent(spark):
    runs = spark.createDataFrame([(1, "10", None, "7", "4", "FIRST_ORDER_APPROVING", 2, "2024-01-01 00:00:00"),
                                  (2, " 11 ", None, "7", "4", "FIRST_ORDER_APPROVING", 2, "2024-01-01 00:00:00"),
                                  (3, "12", None, "7", "4", "FIRST_ORDER_APPROVING", 5, "2024-01-01 00:00:00"),
                                  (4, "13", None, "7", "4", "FIRST_ORDER_APPROVING", 2, "2024-01-01 00:00:00")], RUNS)
    results = spark.createDataFrame([(1, "phone-04", "91", "1", None, '{"telco_score":0.42}', None),
                                     (2, "phone-04", "92", "1", None, "{}", None),
                                     (3, "phone-04", "91", "1", None, '{"telco_score":0.9}', None),
                                     (4, "phone-04", "93", "1", None, '{"telco_score":0.5}', None),
                                     (4, "Phone-04", "91", "1", None, '{"telco_score":"0.5"}', None)], RESULTS)
    got = sorted(map(tuple, V.telco_score(runs, results).collect()))
    assert got == [(10, "Yes", 0.42), (11, "No", None)]


def test_geo_fields_under_either_root(spark):
    doc_new = '{"geoapply_response":{"geo_segmentation":"B2","probability_of_default":0.37,"rate_of_enforceability":45,"is_government_office_address":false,"income_decile":6}}'
    doc_old = doc_new.replace("geoapply_response", "geo_apply_response")
    runs = spark.createDataFrame([(1, "10", None, "7", "6", "ADDED_ID_CARD_DATA", 2, "x"), (2, "11", None, "7", "6", "ADDED_ID_CARD_DATA", 2, "x")], RUNS)
    results = spark.createDataFrame([(1, "address-06", "60", "1", None, doc_new, None), (2, "address-06", "61", "2", None, doc_old, None),
                                     (2, "address-06", "61", "8", None, doc_new, None), (1, "address-06", "60", "1", None, "{}", None)], RESULTS)
    got = sorted(map(tuple, V.geo_score(runs, results).collect()))
    row = ("B2", Decimal(0), Decimal("0.450000"), False, Decimal(6))
    assert got == [(10, *row), (11, *row)]


def test_stage_outcomes_fan_out_per_combination(spark):
    runs = spark.createDataFrame([(1, "10", None, "7", "4", "FIRST_ORDER_APPROVING", 2, "x"), (2, "10", None, "7", "4", "FIRST_ORDER_APPROVING", 3, "x"),
                                  (3, "10", None, "7", "3", "CUSTOMER_CREATED", 2, "x"), (4, "10", None, "7", "3", "CUSTOMER_CREATED", 2, "x"),
                                  (5, "10", None, "7", "3", "CUSTOMER_CREATED", None, "x"), (6, "abc", None, "7", "3", "CUSTOMER_CREATED", 2, "x")], RUNS)
    got = sorted(map(tuple, V.validation_stages(runs).collect()), key=repr)
    assert got == sorted([(10, 2, 2, None, None, None), (10, 2, 3, None, None, None)], key=repr)


def test_points_from_highest_change_of_the_order_day(spark):
    orders = spark.createDataFrame([(1, 7, "2024-01-02 08:00:00"), (2, 8, "2024-01-02 08:00:00"), (3, None, "2024-01-02 08:00:00")],
                                   "id bigint, customer_id bigint, created_at string")
    changes = spark.createDataFrame([(9, 7, "2024-01-02 07:00:00", "90", "1000", "500"), (10, 7, "2024-01-02 23:00:00", "100", "1000", "400"),
                                     (11, 8, "2024-01-01 10:00:00", "5", "10", "5")],
                                    "id bigint, customer_id bigint, created_at string, points string, price_limit string, available_limit string")
    got = sorted(map(tuple, O.points_on_order_day(orders, changes).collect()), key=repr)
    assert got == sorted([(1, 7, "100", "1000", "400"), (2, 8, None, None, None), (3, None, None, None, None)], key=repr)
    asof = {r.order_ID: r.change_id for r in O.points_asof_order(orders, changes).collect()}
    assert asof == {1: 9, 2: 11, 3: None}


def test_run_classification(spark):
    runs = spark.createDataFrame([(1, "10", "20", "7", "4", "X", 2, "x"), (2, "", "20", "7", "4", "X", 2, "x"), (3, "None", "PRE-unknown", "7", "4", "X", 2, "x")], RUNS)
    assert {r.id: r.run for r in V.resolve_runs(runs).collect()} == {1: "order", 2: "precheck", 3: None}


def test_shop_history_type(spark):
    h = spark.createDataFrame(
        [(1, 1, 1, '{"transaction_history":{"total_price":0,"latest_transaction":"2024-01-01"}}'),
         (2, 1, 1, '{"transaction_history":{"total_price":0.01,"latest_transaction":"2024-01-01"}}'),
         (3, 1, 1, '{"transaction_history":null,"note":"no latest_transaction"}'),
         (4, 1, 1, '{"transaction_history":{"total_price":5}}')],
        "customer_id bigint, transaction_count bigint, cashless_count bigint, data string")
    got = {r.customer_id: (r.total_spending, r.eshop_cust_type) for r in O.shop_history(h).collect()}
    assert got == {1: (Decimal("0.00"), "new"), 2: (Decimal("0.01"), "existing"), 3: (None, "new")}


def test_main_item_ties_to_lowest_id(spark):
    goods = spark.createDataFrame([(2, 1, "AB12X", "second", "10.4", "{a,b}"), (1, 1, "XY99Z", "first", "10.2", "{c;d}"),
                                   (3, 1, "DOPRAVA", "shipping", "99", None), (4, 1, "QQ1", "no price", None, None)],
                                  "id bigint, order_id bigint, code string, name string, total_price string, category_tree string")
    r = O.main_item(goods).first()
    assert (r.main_items_count, r.main_item_price, r.main_item_name, r.main_item_category_tree) == (3, Decimal(10), "first", "{c|d}")
