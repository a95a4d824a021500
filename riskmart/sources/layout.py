"""Co-located layout of the landing tables.

Several queries join or aggregate the same large tables on the same keys: validator runs with
their results on the run id, card transactions with cards on the card number, customer-side
tables on the customer id.  Writing those tables once as catalog tables bucketed (and sorted)
by that key, with one bucket count, lets every later join and aggregation on the key run
without a shuffle.  Readers use them through a data location of the form ``catalog:<db>``
(see ``sources.tables.read_table``).

Tables whose row order matters ("first row in file order") are not rewritten: bucketing
reorders rows.  They stay where they landed and are read from there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Table -> bucketing key: the key of its most frequent joins and aggregations.
BUCKET_KEYS = {
    "eshop_orders": "id",
    "order_goods": "order_id",
    "credit_bonuses": "customer_id",
    "shop_histories": "customer_id",
    "points_changes": "customer_id",
    "validator_runs": "id",
    "validator_results": "validator_set_result_id",
    "debit_cards": "CARD_NUM",
    "card_trn_totals": "CARD_NUM",
    "credit_cards": "CARD_NUM",
}
# Tables kept as landed: small dimensions and tables read in file order.
AS_LANDED = ["eshops", "account_balances"]


def bucket_landing_tables(spark: SparkSession, data_dir: str, database: str, buckets: int) -> None:
    """Rewrite the landing tables of ``data_dir`` into ``database`` bucketed by their keys;
    the tables kept as landed are registered over their own files."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, key in BUCKET_KEYS.items():
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
        df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).format("parquet").saveAsTable(f"`{database}`.`{name}`")
    for name in AS_LANDED:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=f"{data_dir.rstrip('/')}/{name}.parquet", source="parquet")
