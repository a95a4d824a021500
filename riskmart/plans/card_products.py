"""The two card-side data products: the debit-card profile and the card portfolio.

The debit profile enriches every debit-card extract row with product flags, contacts,
balances and the transaction profile.  Flags are presence tests against distinct key sets, so
a key listed twice never duplicates a card; contacts and addresses are attribute joins and keep
the extract's own multiplicity.  The portfolio stacks debit and credit profiles and adds the
segmentation columns; per-party and per-value statistics are aggregated once and joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.parsing import (
    integer_text,
    read_comma_number,
    read_integer,
    truncate_to_long,
)
from riskmart.functions.rules import (
    DEBIT_CLASS,
    INACTIVE_BALANCE_LIMIT,
    balance_band,
    expiry_wave,
    transaction_band,
)
from riskmart.operators.choose import first_in_file_order
from riskmart.operators.ranking import percentile_rank
from riskmart.session import checkpoint_root
from riskmart.plans.cards import (
    DEBIT_COLUMNS,
    card_transactions,
    current_balance_per_account,
    party_holdings,
    profile_columns,
)

PARTY_FLAGS = [("other_products", "OTHER_PRODUCTS"), ("mobile_banking", "MOBILE_BANKING"), ("internet_banking", "INTERNET_BANKING"), ("staff", "STAFF_FLAG")]
CARD_FLAGS = [("branch_delivery", "BRANCH_DELIVERY"), ("insurance", "INSURANCE_FLAG")]
CONTACT_COLUMNS = ["MOBILE_PHONE_NUM", "CONT_EMAIL_1", "CONT_EMAIL_2", "CONT_EMAIL_3", "CONT_EMAIL_ADDR"]
ADDRESS_COLUMNS = ["STREET_NAME", "STREET_NUM", "CITY_NAME", "ZIP"]
DEBIT_PROFILE_COLUMNS = [
    "UNI_PT_KEY", "CIF", "CARD_CLASS_CODE", "CARD_NUM", "PRIMARY_ACCOUNT", "PRODUCT", "CARD_SEGMENT", "CARD_BIN",
    "CARD_RANGE", "EMBLEM_ID", "SRC_ID", "CURR_ACC_ID", "ACCOUNT_OPEN_DATE", "CARD_ISSUE_DATE", "CARD_EXPIRY_DATE",
    "CARD_ACTIVATION_DATE", "FIRST_TRN_DATE", "CARD_ACT_FLAG", "IS_CARD_WITH_TOKEN", "OTHER_PRODUCTS", "MOBILE_BANKING",
    "INTERNET_BANKING", "BRANCH_DELIVERY", "STAFF_FLAG", "OWNER_FLAG", "INSURANCE_FLAG", *CONTACT_COLUMNS, *ADDRESS_COLUMNS,
    "TOTAL_TRN_COUNT", "TOTAL_TRN_AMT", "POS_TRN_COUNT", "POS_TRN_AMT", "ATM_TRN_COUNT", "ATM_TRN_AMT", "NET_TRN_COUNT",
    "NET_TRN_AMT", "ORDER_TRN_COUNT", "ORDER_TRN_AMT", "CA_BAL", "AVG_DR_BAL",
]
# Columns of a profile file that are not text.
PROFILE_TYPES = {c: "bigint" for c in DEBIT_PROFILE_COLUMNS if c.endswith("_TRN_COUNT")}
CREDIT_ONLY = ["PRODUCT_TP", "CURRENT_BALANCE", "CARD_ACC_ID", "CONTR_NUM"]
SEGMENT_COLUMNS = [
    "EXCLUDE_INACTIVE", "TRN_PERCENTILE_RANK", "TRN_AMT_PERCENTILE_RANK", "CARD_COUNT", "CARD_CLASS_COUNT",
    "CARD_COUNT_BY_CLASS_DC", "CARD_COUNT_BY_CLASS_CC", "WAVE", "WAVE_COUNT", "TRN_BINS", "CA_BAL_BINS",
]


@dataclass
class DebitExtracts:
    """The debit-card extracts.  Only cards, transactions and current balances are required;
    a missing flag list gives '0' flags, missing contacts or addresses give NULLs."""

    cards: DataFrame
    transactions: DataFrame
    current_balances: DataFrame  # with _position
    other_products: DataFrame | None = None  # UNI_PT_KEY
    mobile_banking: DataFrame | None = None  # UNI_PT_KEY
    internet_banking: DataFrame | None = None  # UNI_PT_KEY
    staff: DataFrame | None = None  # UNI_PT_KEY
    branch_delivery: DataFrame | None = None  # CARD_NUM
    insurance: DataFrame | None = None  # CARD_NUM (its own flag value is not used)
    contacts: DataFrame | None = None  # UNI_PT_KEY, MOBILE_PHONE_NUM, CONT_EMAIL_1..3, CONT_EMAIL_ADDR
    addresses: DataFrame | None = None  # CARD_NUM, STREET_NAME, STREET_NUM, CITY_NAME, ZIP
    owners: DataFrame | None = None  # CARD_NUM, OWNER_FLAG
    average_balances: DataFrame | None = None  # SRC_ID, AVG_DR_BAL, with _position


def presence_flag(df: DataFrame, members: DataFrame | None, key: str, name: str) -> DataFrame:
    """``name`` = '1' when ``key`` occurs in ``members``, else '0'; never adds rows."""
    if members is None:
        return df.withColumn(name, F.lit("0"))
    keys = members.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit("1"))
    return df.join(keys, key, "left").withColumn(name, F.coalesce(F.col("_hit"), F.lit("0"))).drop("_hit")


def product_flags(e: DebitExtracts) -> DataFrame:
    """Per debit-card row: four party flags and two card flags, each '1' or '0'."""
    out = e.cards.select("UNI_PT_KEY", "CARD_NUM")
    for attr, name in PARTY_FLAGS:
        out = presence_flag(out, getattr(e, attr), "UNI_PT_KEY", name)
    for attr, name in CARD_FLAGS:
        out = presence_flag(out, getattr(e, attr), "CARD_NUM", name)
    return out.select("UNI_PT_KEY", "CARD_NUM", *[n for _, n in PARTY_FLAGS], *[n for _, n in CARD_FLAGS])


def _with_contacts(df: DataFrame, e: DebitExtracts) -> DataFrame:
    if e.contacts is not None:
        df = df.join(e.contacts.select("UNI_PT_KEY", *CONTACT_COLUMNS), "UNI_PT_KEY", "left")
    else:
        df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in CONTACT_COLUMNS])
    if e.addresses is not None:
        df = df.join(e.addresses.select("CARD_NUM", *ADDRESS_COLUMNS), "CARD_NUM", "left")
    else:
        df = df.select("*", *[F.lit(None).cast("string").alias(c) for c in ADDRESS_COLUMNS])
    if e.owners is not None:
        owners = e.owners.select("CARD_NUM", integer_text(F.col("OWNER_FLAG").cast("string")).alias("_owner"))
        df = df.join(owners, "CARD_NUM", "left")
    else:
        df = df.withColumn("_owner", F.lit(None).cast("string"))
    return df.withColumn("OWNER_FLAG", F.coalesce(F.col("_owner"), F.lit("0"))).drop("_owner")


def card_contacts(e: DebitExtracts) -> DataFrame:
    """Phone and e-mails by party, address and owner flag by card, for each debit-card row."""
    base = e.cards.select("UNI_PT_KEY", "CARD_NUM")
    return _with_contacts(base, e).select("UNI_PT_KEY", "CARD_NUM", *CONTACT_COLUMNS, *ADDRESS_COLUMNS, "OWNER_FLAG")


def average_balance_per_account(average_balances: DataFrame) -> DataFrame:
    """First row per account id as written, its average debit balance truncated, as text."""
    rows = average_balances.select(
        "SRC_ID", truncate_to_long(read_comma_number("AVG_DR_BAL")).cast("string").alias("AVG_DR_BAL"), "_position"
    ).where(F.col("SRC_ID").isNotNull())
    return first_in_file_order(rows, ["SRC_ID"], ["AVG_DR_BAL"])


def debit_profile(e: DebitExtracts) -> DataFrame:
    """The 47-column debit-card profile, one row per extract row (times contact fan-out)."""
    df = e.cards.select(*DEBIT_COLUMNS)
    for attr, name in PARTY_FLAGS:
        df = presence_flag(df, getattr(e, attr), "UNI_PT_KEY", name)
    for attr, name in CARD_FLAGS:
        df = presence_flag(df, getattr(e, attr), "CARD_NUM", name)
    df = _with_contacts(df, e)
    current = current_balance_per_account(e.current_balances).select(F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), "CURR_ACC_ID", "CA_BAL")
    df = df.join(current, "PRIMARY_ACCOUNT", "left")
    df = df.join(card_transactions(e.transactions), "CARD_NUM", "left").select("*", *profile_columns())
    if e.average_balances is not None:
        avg = average_balance_per_account(e.average_balances).select(F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), "AVG_DR_BAL")
        df = df.join(avg.withColumn("SRC_ID", F.col("PRIMARY_ACCOUNT")), "PRIMARY_ACCOUNT", "left")
    else:
        df = df.select("*", F.lit(None).cast("string").alias("SRC_ID"), F.lit(None).cast("string").alias("AVG_DR_BAL"))
    return df.select(*DEBIT_PROFILE_COLUMNS)


# ------------------------------------------------------------------ the portfolio

def _filled(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit("0"))


def clean_portfolio_rows(rows: DataFrame) -> DataFrame:
    """Fill and retype: missing values become '0' before each reading."""
    return rows.withColumns({
        "ZIP": read_integer(F.trim(_filled("ZIP"))),
        **{c: _filled(c) for c in ("STREET_NUM", "STREET_NAME", "CITY_NAME", "PRODUCT", "PRODUCT_TP")},
        **{c: truncate_to_long(read_comma_number(_filled(c))) for c in ("CA_BAL", "AVG_DR_BAL", "CURRENT_BALANCE")},
        **{c: integer_text(_filled(c)) for c in ("SRC_ID", "CURR_ACC_ID", "CARD_ACC_ID", "CONTR_NUM")},
    })


def card_portfolio(debit_profile_rows: DataFrame, credit_profile: DataFrame) -> DataFrame:
    """Debit and credit profiles stacked by column name, cleaned, and segmented."""
    credit = credit_profile.withColumns({
        "TOTAL_TRN_COUNT": read_integer(F.col("TOTAL_TRN_COUNT").cast("string")),
        "TOTAL_TRN_AMT": truncate_to_long(read_comma_number("TOTAL_TRN_AMT")).cast("string"),
    })
    rows = debit_profile_rows.unionByName(credit, allowMissingColumns=True)
    rows = rows.select(*DEBIT_PROFILE_COLUMNS, *CREDIT_ONLY)
    rows = clean_portfolio_rows(rows).withColumn("_amt", read_comma_number("TOTAL_TRN_AMT").cast("decimal(38,0)"))
    # The stacked rows feed five statistics; materialize them once in the checkpoint folder
    # instead of recomputing both profiles for every branch.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    inactive_hit = (F.col("TOTAL_TRN_COUNT") == 0) & (F.col("CARD_CLASS_CODE") == DEBIT_CLASS) & (F.coalesce("CA_BAL", F.lit(0)) < INACTIVE_BALANCE_LIMIT)
    inactive = rows.where(F.col("CARD_NUM").isNotNull()).groupBy("CARD_NUM").agg(
        F.max(F.when(inactive_hit, 1).otherwise(0)).cast("string").alias("EXCLUDE_INACTIVE")
    )
    rows = rows.join(inactive, "CARD_NUM", "left").withColumn("EXCLUDE_INACTIVE", F.coalesce("EXCLUDE_INACTIVE", F.lit("0")))
    rows = percentile_rank(rows, "TOTAL_TRN_COUNT", "TRN_PERCENTILE_RANK")
    rows = percentile_rank(rows, "_amt", "TRN_AMT_PERCENTILE_RANK")
    holdings = party_holdings(rows.select("UNI_PT_KEY", "CARD_NUM", "CARD_CLASS_CODE"), rows.limit(0).select("UNI_PT_KEY", "CARD_NUM", "CARD_CLASS_CODE"))
    rows = rows.withColumn("WAVE", expiry_wave(F.col("CARD_SEGMENT"), F.col("CARD_EXPIRY_DATE")))
    waves = rows.where(F.col("UNI_PT_KEY").isNotNull()).groupBy("UNI_PT_KEY").agg(F.count_distinct("WAVE").alias("WAVE_COUNT"))
    rows = rows.join(holdings, "UNI_PT_KEY", "left").join(waves, "UNI_PT_KEY", "left")
    rows = rows.withColumn("TRN_BINS", transaction_band(F.col("TOTAL_TRN_COUNT"))).withColumn("CA_BAL_BINS", balance_band(F.col("CA_BAL")))
    return rows.select(*DEBIT_PROFILE_COLUMNS, *CREDIT_ONLY, *SEGMENT_COLUMNS)


# Extract folders of a debit extract delivery: field of DebitExtracts -> columns read.
EXTRACT_COLUMNS = {
    "cards": None,
    "transactions": ["CARD_NUM", "TRN_TP", "TRN_COUNT", "TRN_AMT"],
    "current_balances": ["SRC_ID", "CA_BAL", "CURR_ACC_ID"],
    "other_products": ["UNI_PT_KEY"],
    "mobile_banking": ["UNI_PT_KEY"],
    "internet_banking": ["UNI_PT_KEY"],
    "staff": ["UNI_PT_KEY"],
    "branch_delivery": ["CARD_NUM"],
    "insurance": ["CARD_NUM"],
    "contacts": ["UNI_PT_KEY", *CONTACT_COLUMNS],
    "addresses": ["CARD_NUM", *ADDRESS_COLUMNS],
    "owners": ["CARD_NUM", "OWNER_FLAG"],
    "average_balances": ["SRC_ID", "AVG_DR_BAL"],
}
POSITIONED = {"current_balances", "average_balances"}


def read_debit_extracts(spark, folder: str) -> DebitExtracts:
    """Read a delivery of ';'-separated extract files, one subfolder per extract named like
    the fields of ``DebitExtracts``.  Cards, transactions and current balances are required;
    the other extracts are optional.  Balance extracts keep their file order."""
    from riskmart.sources.csv import read_extract_csv

    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for name, cols in EXTRACT_COLUMNS.items():
        sub = f"{folder.rstrip('/')}/{name}"
        if fs.exists(jvm.org.apache.hadoop.fs.Path(sub)):
            found[name] = read_extract_csv(spark, sub, columns=cols, with_position=name in POSITIONED)
    missing = [n for n in ("cards", "transactions", "current_balances") if n not in found]
    if missing:
        raise ValueError(f"missing extracts in {folder}: {missing}")
    return DebitExtracts(**found)
