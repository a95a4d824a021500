"""Shapes and grains of the four data products over sf0.01."""

import duckdb

from riskmart.plans import products


def test_order_mart_rows_are_distinct(spark, data_root):
    mart = products.order_mart_from(spark, f"{data_root}/sf0.01")
    assert len(mart.columns) == 118
    assert mart.count() == mart.distinct().count()
    orders = spark.read.parquet(f"{data_root}/sf0.01/eshop_orders.parquet").where("eshop_id <> 1").select("id").distinct().count()
    assert mart.select("order_ID").distinct().count() == orders


def test_validator_mart_keeps_every_run(spark, data_root):
    d = f"{data_root}/sf0.01"
    mart = products.validator_mart_from(spark, d)
    assert len(mart.columns) == 20
    runs = spark.read.parquet(f"{d}/validator_runs.parquet")
    assert mart.select("valset_id").distinct().count() <= runs.count()
    assert mart.where("run = 'precheck' and eshop_name is null").count() < mart.where("run = 'precheck'").count()


def test_debit_profile_and_portfolio_grains(spark, data_root):
    d = f"{data_root}/sf0.01"
    profile = products.debit_profile_from(spark, d)
    assert len(profile.columns) == 47
    # Contacts, addresses and owners that are listed twice give a card one row each.
    listed = lambda name, key: f"(SELECT {key} FROM '{d}/card_extracts.parquet' WHERE extract = '{name}') USING ({key})"
    joins = " LEFT JOIN ".join([listed("party_contacts", "UNI_PT_KEY"), listed("card_addresses", "CARD_NUM"), listed("card_owners", "CARD_NUM")])
    debit_rows = duckdb.sql(f"SELECT count(*) FROM '{d}/debit_cards.parquet' LEFT JOIN {joins}").fetchall()[0][0]
    credit_rows = spark.read.parquet(f"{d}/credit_cards.parquet").count()
    assert profile.count() == debit_rows
    portfolio = products.card_portfolio_from(spark, d)
    assert len(portfolio.columns) == 62
    assert portfolio.count() == debit_rows + credit_rows
    assert portfolio.where("CARD_CLASS_CODE = 'CC' and EXCLUDE_INACTIVE = '1'").count() == 0
