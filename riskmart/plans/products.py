"""The data products over a data folder: which extract feeds which input.

Small extracts land together in one table (``shop_extracts``, ``card_extracts``) whose column
``extract`` names the delivery a row came from; ``codebooks`` holds one row per code with its meaning
in each codebook.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.plans import card_products as C
from riskmart.plans import order_marts as M
from riskmart.sources.tables import POSITION, read_table

#: Input of the debit profile -> its extract and columns.
CARD_EXTRACTS = {
    "other_products": ("other_products", ["UNI_PT_KEY"]),
    "mobile_banking": ("mobile_banking", ["UNI_PT_KEY"]),
    "internet_banking": ("internet_banking", ["UNI_PT_KEY"]),
    "staff": ("staff", ["UNI_PT_KEY"]),
    "branch_delivery": ("branch_delivery", ["CARD_NUM"]),
    "insurance": ("card_insurance", ["CARD_NUM"]),
    "contacts": ("party_contacts", ["UNI_PT_KEY", *C.CONTACT_COLUMNS]),
    "addresses": ("card_addresses", ["CARD_NUM", *C.ADDRESS_COLUMNS]),
    "owners": ("card_owners", ["CARD_NUM", "OWNER_FLAG"]),
    "average_balances": ("average_balances", ["SRC_ID", "AVG_DR_BAL", POSITION]),
}


def _shop_extract(spark: SparkSession, d: str, name: str, *columns: str) -> DataFrame:
    return read_table(spark, d, "shop_extracts").where(F.col("extract") == name).selectExpr(*columns)


def addresses(spark: SparkSession, d: str) -> DataFrame:
    return _shop_extract(spark, d, "order_addresses", "order_id", "type", "zip_code", "normalized_city", "normalized_full_street")


def fingerprints(spark: SparkSession, d: str) -> DataFrame:
    return _shop_extract(spark, d, "fingerprints", "fingerprint_id as id", "value", "source_data_id")


def fingerprint_data(spark: SparkSession, d: str) -> DataFrame:
    return _shop_extract(spark, d, "fingerprint_data", "source_data_id as id", "local_ips", "user_agent", "cookie", "resolution", "social_leaks")


def prechecks(spark: SparkSession, d: str) -> DataFrame:
    return _shop_extract(spark, d, "prechecks", "precheck_id as id", "eshop_id", "matched_customer_id")


def codebook(spark: SparkSession, d: str, code: str, **labels: str) -> DataFrame:
    """The codes that have a meaning in these columns: ``code`` names the code, ``labels`` the columns."""
    known = F.coalesce(*labels.values()).isNotNull()
    return read_table(spark, d, "codebooks").where(known).select(F.col("code").alias(code), *[F.col(c).alias(n) for n, c in labels.items()])


def run_states(spark: SparkSession, d: str) -> DataFrame:
    return codebook(spark, d, "state", state_desc_EN="run_state_desc_EN").withColumn("state", F.col("state").try_cast("bigint"))


def order_codebooks(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        "order_states": codebook(spark, d, "state", Finished="order_finished", state_desc_EN="order_state_desc_EN"),
        "state_reasons": codebook(spark, d, "state_reason", state_reason_desc_EN="state_reason_desc_EN"),
        "debt_states": codebook(spark, d, "debt_state", debt_state_CZ="debt_state_CZ"),
    }


def order_mart_inputs(spark: SparkSession, d: str) -> M.OrderMartInputs:
    return M.OrderMartInputs(
        orders=read_table(spark, d, "eshop_orders"), shops=read_table(spark, d, "eshops"),
        goods=read_table(spark, d, "order_goods"), bonuses=read_table(spark, d, "credit_bonuses"),
        histories=read_table(spark, d, "shop_histories"), changes=read_table(spark, d, "points_changes"),
        runs=read_table(spark, d, "validator_runs"), results=read_table(spark, d, "validator_results"),
        customers=read_table(spark, d, "customers"), addresses=addresses(spark, d), fingerprints=fingerprints(spark, d),
        fingerprint_data=fingerprint_data(spark, d), run_states=run_states(spark, d), **order_codebooks(spark, d),
    )


def validator_mart_inputs(spark: SparkSession, d: str) -> M.ValidatorMartInputs:
    return M.ValidatorMartInputs(
        runs=read_table(spark, d, "validator_runs"), results=read_table(spark, d, "validator_results"),
        orders=read_table(spark, d, "eshop_orders"), shops=read_table(spark, d, "eshops"), prechecks=prechecks(spark, d),
        run_states=run_states(spark, d), configs=codebook(spark, d, "id", title="config_title"),
        result_codes=codebook(spark, d, "result", result_desc_EN="result_desc_EN"),
        fail_actions=codebook(spark, d, "failed_action", fail_desc_EN="fail_desc_EN"),
    )


def debit_extracts(spark: SparkSession, d: str) -> C.DebitExtracts:
    landed = read_table(spark, d, "card_extracts", with_position=True)
    return C.DebitExtracts(
        cards=read_table(spark, d, "debit_cards"), transactions=read_table(spark, d, "card_trn_totals"),
        current_balances=read_table(spark, d, "account_balances", with_position=True),
        **{name: landed.where(F.col("extract") == extract).select(*columns) for name, (extract, columns) in CARD_EXTRACTS.items()},
    )


def order_mart_from(spark, d):
    return M.order_mart(order_mart_inputs(spark, d))


def validator_mart_from(spark, d):
    return M.validator_mart(validator_mart_inputs(spark, d))


def order_customer_identity_from(spark, d):
    return M.order_customer_identity(read_table(spark, d, "eshop_orders"), read_table(spark, d, "customers"))


def order_address_split_from(spark, d):
    return M.order_address_split(read_table(spark, d, "eshop_orders"), addresses(spark, d))


def device_fingerprint_from(spark, d):
    return M.device_fingerprint(read_table(spark, d, "eshop_orders"), fingerprints(spark, d), fingerprint_data(spark, d))


def order_state_labels_from(spark, d):
    return M.order_state_labels(read_table(spark, d, "eshop_orders"), **order_codebooks(spark, d))


def debit_profile_from(spark, d):
    return C.debit_profile(debit_extracts(spark, d))


def product_flags_from(spark, d):
    return C.product_flags(debit_extracts(spark, d))


def card_contacts_from(spark, d):
    return C.card_contacts(debit_extracts(spark, d))


def card_portfolio_from(spark, d):
    return C.card_portfolio(C.debit_profile(debit_extracts(spark, d)), read_table(spark, d, "credit_cards"))
