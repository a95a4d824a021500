from datetime import date

from riskmart.jobs import run_order_mart


def test_runs_without_extracts_and_carries_todays_date(spark, data_root, tmp_path):
    before = date.today()
    run_order_mart(spark, f"{data_root}/sf0.001", str(tmp_path))
    mart = spark.read.parquet(f"{tmp_path}/order_mart")
    rows = mart.select("rep_date", "birth_date", "ba_city", "cookie").distinct().collect()
    assert len(rows) == 1 and before <= rows[0].rep_date <= date.today()
    assert rows[0][1:] == (None, None, None)
    assert mart.where("cust_IC is not null").count() > 0
