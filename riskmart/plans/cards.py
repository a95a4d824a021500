"""Card portfolio queries over the debit and credit card extracts.

Grains: a *card* is a distinct non-null CARD_NUM; a *party* a distinct non-null UNI_PT_KEY.
Extract rows that share a CARD_NUM are copies, so card-level attributes come from any one of
them.  A card present in both extracts takes its debit values.

Aggregation always happens before joining: the transaction extract is folded to one row per
card in a single pass (total and four channels as conditional sums), balances to one row per
account, and only then joined to cards -- every join below is one-to-one or many-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.parsing import (
    comma_decimal_text,
    integer_text,
    read_comma_number,
    read_integer,
    truncate,
    truncate_to_long,
)
from riskmart.functions.rules import (
    CHANNELS,
    CREDIT_CLASS,
    DEBIT_CLASS,
    INACTIVE_BALANCE_LIMIT,
    balance_band,
    expiry_wave,
    transaction_band,
)
from riskmart.operators.choose import first_in_file_order
from riskmart.operators.ranking import percentile_rank
from riskmart.session import checkpoint_root
from riskmart.sources.tables import read_table

DEBIT_COLUMNS = [
    "UNI_PT_KEY", "CIF", "CARD_CLASS_CODE", "CARD_NUM", "PRODUCT", "PRIMARY_ACCOUNT", "CARD_SEGMENT",
    "CARD_BIN", "CARD_RANGE", "EMBLEM_ID", "ACCOUNT_OPEN_DATE", "CARD_ISSUE_DATE", "CARD_EXPIRY_DATE",
    "CARD_ACTIVATION_DATE", "FIRST_TRN_DATE", "CARD_ACT_FLAG", "IS_CARD_WITH_TOKEN",
]
CREDIT_ONLY_COLUMNS = [
    "PRODUCT_TP", "TOTAL_TRN_COUNT", "TOTAL_TRN_AMT", "CURRENT_BALANCE", "CARD_ACC_ID", "CONTR_NUM",
    "ZIP", "STREET_NAME", "STREET_NUM", "CITY_NAME",
]
TRN_PROFILE_COLUMNS = ["TOTAL_TRN_COUNT", "TOTAL_TRN_AMT"] + [
    f"{p}_TRN_{m}" for _, p in CHANNELS for m in ("COUNT", "AMT")
]


# ------------------------------------------------------------------ building blocks

def card_union(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Bag union of both extracts aligned by column name; missing columns are NULL."""
    out = debit.unionByName(credit, allowMissingColumns=True)
    return out.select(*DEBIT_COLUMNS, *CREDIT_ONLY_COLUMNS)


def trn_amount(c: Column) -> Column:
    """One transaction-row amount: decimal comma read exactly, rounded half-even to cents."""
    return F.bround(read_comma_number(c, "decimal(38,10)"), 2).cast("decimal(30,2)")


def card_transactions(trn: DataFrame) -> DataFrame:
    """One row per CARD_NUM of the transaction extract: summed counts and exact amounts, in
    total (any TRN_TP) and per channel.  Sums are NULL when nothing readable sums."""
    rows = trn.select(
        "CARD_NUM", "TRN_TP", read_integer("TRN_COUNT").alias("_n"), trn_amount(F.col("TRN_AMT")).alias("_a")
    )
    aggs = [F.sum("_n").alias("_TOTAL_n"), F.sum("_a").alias("_TOTAL_a")]
    for code, prefix in CHANNELS:
        hit = F.col("TRN_TP") == code
        aggs += [F.sum(F.when(hit, F.col("_n"))).alias(f"_{prefix}_n"), F.sum(F.when(hit, F.col("_a"))).alias(f"_{prefix}_a")]
    return rows.where(F.col("CARD_NUM").isNotNull()).groupBy("CARD_NUM").agg(*aggs)


def profile_columns(prefixes=("TOTAL",) + tuple(p for _, p in CHANNELS)) -> list[Column]:
    """Counts default to 0; amounts are the exact sum truncated toward zero as integer text."""
    out = []
    for p in prefixes:
        out.append(F.coalesce(F.col(f"_{p}_n"), F.lit(0)).cast("bigint").alias(f"{p}_TRN_COUNT"))
        out.append(F.coalesce(truncate(F.col(f"_{p}_a")).cast("string"), F.lit("0")).alias(f"{p}_TRN_AMT"))
    return out


def current_balance_per_account(balances: DataFrame) -> DataFrame:
    """One row per normalized account id: the first extract row in file order.

    ``balances`` must carry ``_position`` (``read_table(..., with_position=True)``).
    """
    norm = balances.select(
        integer_text("SRC_ID").alias("SRC_ID"),
        comma_decimal_text(F.col("CA_BAL")).alias("CA_BAL"),
        "CURR_ACC_ID",
        "_position",
    ).where(F.col("SRC_ID").isNotNull())
    return first_in_file_order(norm, ["SRC_ID"], ["CA_BAL", "CURR_ACC_ID"])


def distinct_cards(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null CARD_NUM (rows sharing a CARD_NUM are copies)."""
    return df.where(F.col("CARD_NUM").isNotNull()).select(*cols).dropDuplicates(["CARD_NUM"])


def debit_card_measures(debit: DataFrame, trn: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Per debit card: n (summed counts, 0 without rows), a (truncated summed amounts, 0 without
    rows) and b (truncated current balance of its primary account, 0 when missing or when no
    balances are given)."""
    cards = distinct_cards(debit, ["CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "CARD_SEGMENT", "CARD_EXPIRY_DATE", "PRIMARY_ACCOUNT"])
    totals = card_transactions(trn).select("CARD_NUM", "_TOTAL_n", "_TOTAL_a")
    joined = cards.join(totals, "CARD_NUM", "left")
    if balances is None:
        joined = joined.withColumn("CA_BAL", F.lit(None).cast("string"))
    else:
        bal = current_balance_per_account(balances).select(F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), "CA_BAL")
        joined = joined.join(bal, "PRIMARY_ACCOUNT", "left")
    return (
        joined
        .select(
            "CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "CARD_SEGMENT", "CARD_EXPIRY_DATE",
            F.coalesce(F.col("_TOTAL_n"), F.lit(0)).cast("bigint").alias("n"),
            F.coalesce(truncate(F.col("_TOTAL_a")), F.lit(0)).cast("decimal(38,0)").alias("a"),
            F.coalesce(truncate_to_long(read_comma_number("CA_BAL")), F.lit(0)).alias("b"),
        )
    )


def credit_card_measures(credit: DataFrame) -> DataFrame:
    """Per credit card: n and a from its own totals (NULL when unreadable), b = 0."""
    cards = distinct_cards(credit, ["CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "CARD_SEGMENT", "CARD_EXPIRY_DATE", "TOTAL_TRN_COUNT", "TOTAL_TRN_AMT"])
    return cards.select(
        "CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "CARD_SEGMENT", "CARD_EXPIRY_DATE",
        read_integer("TOTAL_TRN_COUNT").alias("n"),
        truncate(read_comma_number("TOTAL_TRN_AMT")).cast("decimal(38,0)").alias("a"),
        F.lit(0).cast("bigint").alias("b"),
    )


def prefer_debit(debit_rows: DataFrame, credit_rows: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null CARD_NUM over both extracts; a card in both takes its debit row.

    A single union and one aggregation: the row with the smallest (source, attributes) struct
    wins, source 0 being the debit extract.  Rows sharing a CARD_NUM within one extract are
    copies, so which copy wins does not matter.
    """
    attrs = [c for c in cols if c != "CARD_NUM"]
    tagged = debit_rows.select("CARD_NUM", F.lit(0).alias("_src"), *attrs).unionByName(
        credit_rows.select("CARD_NUM", F.lit(1).alias("_src"), *attrs)
    )
    best = tagged.where(F.col("CARD_NUM").isNotNull()).groupBy("CARD_NUM").agg(F.min(F.struct("_src", *attrs)).alias("_best"))
    return best.select("CARD_NUM", *[F.col("_best")[c].alias(c) for c in attrs])


def all_card_measures(debit: DataFrame, credit: DataFrame, trn: DataFrame, balances: DataFrame | None) -> DataFrame:
    """Every card of both extracts with its measures; a card in both takes its debit values."""
    cols = ["CARD_NUM", "UNI_PT_KEY", "CARD_CLASS_CODE", "CARD_SEGMENT", "CARD_EXPIRY_DATE", "n", "a", "b"]
    return prefer_debit(debit_card_measures(debit, trn, balances), credit_card_measures(credit), cols)


def all_cards(debit: DataFrame, credit: DataFrame, cols: list[str]) -> DataFrame:
    """Card attributes for every card; debit row wins for cards in both extracts."""
    return prefer_debit(debit, credit, cols)


# ------------------------------------------------------------------ queries

def card_cleaning(credit: DataFrame) -> DataFrame:
    """Fill and retype the credit extract: missing values become '0' before each reading."""
    def filled(c):
        return F.coalesce(F.col(c), F.lit("0"))

    return credit.select(
        "CARD_NUM",
        read_integer(F.trim(filled("ZIP"))).alias("ZIP"),
        *[filled(c).alias(c) for c in ("STREET_NUM", "STREET_NAME", "CITY_NAME", "PRODUCT", "PRODUCT_TP")],
        truncate_to_long(read_comma_number(filled("CURRENT_BALANCE"))).alias("CURRENT_BALANCE"),
        integer_text(filled("CARD_ACC_ID")).alias("CARD_ACC_ID"),
        integer_text(filled("CONTR_NUM")).alias("CONTR_NUM"),
    )


def transaction_profile(debit: DataFrame, trn: DataFrame) -> DataFrame:
    """Per debit card: transaction counts and amounts in total and per channel, 0 when none."""
    cards = debit.where(F.col("CARD_NUM").isNotNull()).select("CARD_NUM").distinct()
    return cards.join(card_transactions(trn), "CARD_NUM", "left").select("CARD_NUM", *profile_columns())


def inactive_cards(debit: DataFrame, credit: DataFrame, trn: DataFrame, balances: DataFrame) -> DataFrame:
    """EXCLUDE_INACTIVE '1' when some row of the card is a debit-class card with no
    transactions and a balance below the limit; credit rows have balance 0."""
    d = debit_card_measures(debit, trn, balances).select("CARD_NUM", "CARD_CLASS_CODE", "n", "b")
    c = credit_card_measures(credit).select("CARD_NUM", "CARD_CLASS_CODE", "n", "b")
    rows = d.unionByName(c)
    hit = (F.col("CARD_CLASS_CODE") == DEBIT_CLASS) & (F.col("n") == 0) & (F.col("b") < INACTIVE_BALANCE_LIMIT)
    return rows.groupBy("CARD_NUM").agg(
        F.max(F.when(hit, 1).otherwise(0)).cast("string").alias("EXCLUDE_INACTIVE")
    )


def trn_percentile_ranks(debit: DataFrame, credit: DataFrame, trn: DataFrame, balances: DataFrame | None = None) -> DataFrame:
    """Per card: exact percentile ranks of its transaction count and amount among all cards."""
    cards = all_card_measures(debit, credit, trn, balances).select("CARD_NUM", "n", "a")
    # One row per card feeds four branches (two histograms, two join-backs): materialize it
    # once in the checkpoint folder rather than re-aggregating the transactions four times.
    checkpoint_root(cards.sparkSession)
    cards = cards.checkpoint(eager=True)
    ranked = percentile_rank(cards, "n", "TRN_PERCENTILE_RANK")
    ranked = percentile_rank(ranked, "a", "TRN_AMT_PERCENTILE_RANK")
    return ranked.select("CARD_NUM", "TRN_PERCENTILE_RANK", "TRN_AMT_PERCENTILE_RANK")


def party_holdings(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Per party: distinct cards, card classes, and debit and credit cards held.  Rows are
    made distinct on (party, card, class) first, so the distinct counts work on few rows."""
    rows = (
        debit.select("UNI_PT_KEY", "CARD_NUM", "CARD_CLASS_CODE")
        .unionByName(credit.select("UNI_PT_KEY", "CARD_NUM", "CARD_CLASS_CODE"))
        .where(F.col("UNI_PT_KEY").isNotNull())
        .distinct()
    )
    cls = F.col("CARD_CLASS_CODE")
    return rows.groupBy("UNI_PT_KEY").agg(
        F.count_distinct("CARD_NUM").alias("CARD_COUNT"),
        F.count_distinct(cls).cast("string").alias("CARD_CLASS_COUNT"),
        F.count_distinct(F.when(cls == DEBIT_CLASS, F.col("CARD_NUM"))).cast("string").alias("CARD_COUNT_BY_CLASS_DC"),
        F.count_distinct(F.when(cls == CREDIT_CLASS, F.col("CARD_NUM"))).cast("string").alias("CARD_COUNT_BY_CLASS_CC"),
    )


def card_waves(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Every card (debit row wins) with its party, segment and replacement wave."""
    cards = all_cards(debit, credit, ["CARD_NUM", "UNI_PT_KEY", "CARD_SEGMENT", "CARD_EXPIRY_DATE"])
    return cards.select("CARD_NUM", "UNI_PT_KEY", "CARD_SEGMENT", expiry_wave(F.col("CARD_SEGMENT"), F.col("CARD_EXPIRY_DATE")).alias("WAVE"))


def expiry_waves(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Per card: its replacement wave, 1 to 5 by expiry for eligible segments, else 0."""
    return card_waves(debit, credit).select("CARD_NUM", "UNI_PT_KEY", "WAVE")


def party_wave_count(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Per party: how many different waves its cards fall into, wave 0 included."""
    return (
        card_waves(debit, credit)
        .where(F.col("UNI_PT_KEY").isNotNull())
        .groupBy("UNI_PT_KEY")
        .agg(F.count_distinct("WAVE").alias("WAVE_COUNT"))
    )


def wave_segment_summary(debit: DataFrame, credit: DataFrame) -> DataFrame:
    """Cards per replacement wave and card segment, for reissue planning."""
    return card_waves(debit, credit).groupBy("WAVE", "CARD_SEGMENT").agg(F.count(F.lit(1)).alias("cards"))


def transaction_bands(debit: DataFrame, credit: DataFrame, trn: DataFrame) -> DataFrame:
    """Per card: total transaction count and its activity band."""
    cards = all_card_measures(debit, credit, trn, None)
    return cards.select("CARD_NUM", F.col("n").alias("TOTAL_TRN_COUNT"), transaction_band(F.col("n")).alias("TRN_BINS"))


def balance_bands(debit: DataFrame, credit: DataFrame, balances: DataFrame) -> DataFrame:
    """Per card: truncated current-account balance (0 for credit cards) and its band."""
    d = distinct_cards(debit, ["CARD_NUM", "PRIMARY_ACCOUNT"])
    bal = current_balance_per_account(balances).select(F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), "CA_BAL")
    d = d.join(bal, "PRIMARY_ACCOUNT", "left").select(
        "CARD_NUM", F.coalesce(truncate_to_long(read_comma_number("CA_BAL")), F.lit(0)).alias("b")
    )
    c = credit.select("CARD_NUM", F.lit(0).cast("bigint").alias("b"))
    cards = prefer_debit(d, c, ["CARD_NUM", "b"])
    return cards.select("CARD_NUM", F.col("b").alias("CA_BAL"), balance_band(F.col("b")).alias("CA_BAL_BINS"))


def band_matrix(debit: DataFrame, trn: DataFrame, balances: DataFrame) -> DataFrame:
    """Debit cards per (activity band, balance band) pair."""
    cards = debit_card_measures(debit, trn, balances)
    return (
        cards.select(transaction_band(F.col("n")).alias("TRN_BINS"), balance_band(F.col("b")).alias("CA_BAL_BINS"))
        .groupBy("TRN_BINS", "CA_BAL_BINS")
        .agg(F.count(F.lit(1)).alias("cards"))
    )


def party_channel_mix(debit: DataFrame, trn: DataFrame) -> DataFrame:
    """Per party: all transaction counts over its debit cards and the share per channel."""
    cards = debit.where(F.col("CARD_NUM").isNotNull() & F.col("UNI_PT_KEY").isNotNull()).select("UNI_PT_KEY", "CARD_NUM").distinct()
    per_card = card_transactions(trn).select("CARD_NUM", "_TOTAL_n", *[f"_{p}_n" for _, p in CHANNELS])
    joined = cards.join(per_card, "CARD_NUM", "left")
    sums = joined.groupBy("UNI_PT_KEY").agg(
        F.coalesce(F.sum("_TOTAL_n"), F.lit(0)).cast("bigint").alias("total"),
        *[F.coalesce(F.sum(f"_{p}_n"), F.lit(0)).alias(f"_{p}") for _, p in CHANNELS],
    )
    total = F.col("total")
    return sums.select(
        "UNI_PT_KEY", "total",
        *[F.when(total != 0, F.col(f"_{p}") / total).alias(f"{p.lower()}_share") for _, p in CHANNELS],
    )


# ------------------------------------------------------------------ readers

def _read(spark, data_dir, *names, position=("account_balances",)):
    return [read_table(spark, data_dir, n, with_position=n in position) for n in names]


def card_union_from(spark, data_dir):
    return card_union(*_read(spark, data_dir, "debit_cards", "credit_cards"))


def card_cleaning_from(spark, data_dir):
    return card_cleaning(*_read(spark, data_dir, "credit_cards"))


def current_balance_per_account_from(spark, data_dir):
    return current_balance_per_account(*_read(spark, data_dir, "account_balances"))


def transaction_profile_from(spark, data_dir):
    return transaction_profile(*_read(spark, data_dir, "debit_cards", "card_trn_totals"))


def inactive_cards_from(spark, data_dir):
    return inactive_cards(*_read(spark, data_dir, "debit_cards", "credit_cards", "card_trn_totals", "account_balances"))


def trn_percentile_ranks_from(spark, data_dir):
    return trn_percentile_ranks(*_read(spark, data_dir, "debit_cards", "credit_cards", "card_trn_totals"))


def party_holdings_from(spark, data_dir):
    return party_holdings(*_read(spark, data_dir, "debit_cards", "credit_cards"))


def expiry_waves_from(spark, data_dir):
    return expiry_waves(*_read(spark, data_dir, "debit_cards", "credit_cards"))


def party_wave_count_from(spark, data_dir):
    return party_wave_count(*_read(spark, data_dir, "debit_cards", "credit_cards"))


def wave_segment_summary_from(spark, data_dir):
    return wave_segment_summary(*_read(spark, data_dir, "debit_cards", "credit_cards"))


def transaction_bands_from(spark, data_dir):
    return transaction_bands(*_read(spark, data_dir, "debit_cards", "credit_cards", "card_trn_totals"))


def balance_bands_from(spark, data_dir):
    return balance_bands(*_read(spark, data_dir, "debit_cards", "credit_cards", "account_balances"))


def band_matrix_from(spark, data_dir):
    return band_matrix(*_read(spark, data_dir, "debit_cards", "card_trn_totals", "account_balances"))


def party_channel_mix_from(spark, data_dir):
    return party_channel_mix(*_read(spark, data_dir, "debit_cards", "card_trn_totals"))


# ------------------------------------------------------------------ intake and profile

_TRN_COUNT_OK = r"^-?\d+\z"
_TRN_AMT_OK = r"^-?\d+(\.\d+)?\z"


def card_trn_intake(trn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid transaction rows, invalid rows unchanged).

    Valid: TRN_COUNT is an integer and TRN_AMT, with ',' as '.', a plain decimal number, and
    both fit their types.
    """
    amt = comma_decimal_text(F.col("TRN_AMT"))
    count = F.col("TRN_COUNT").try_cast("bigint")
    cents = F.bround(amt.try_cast("decimal(38,10)"), 2).try_cast("decimal(18,2)")
    ok = F.coalesce(F.col("TRN_COUNT").rlike(_TRN_COUNT_OK) & amt.rlike(_TRN_AMT_OK), F.lit(False)) & count.isNotNull() & cents.isNotNull()
    checked = trn.withColumn("_ok", ok)
    valid = checked.where("_ok").select(
        "CARD_NUM", "TRN_TP", count.alias("TRN_COUNT"), cents.alias("TRN_AMT"),
    )
    quarantine = checked.where(~F.col("_ok")).drop("_ok")
    return valid, quarantine


def debit_profile_core(debit: DataFrame, trn: DataFrame, balances: DataFrame) -> DataFrame:
    """One row per debit extract row: card attributes, the primary account's current balance
    and the card's transaction profile.  Both enrichments are many-to-one joins on
    pre-aggregated sides, so the row count is that of the extract."""
    bal = current_balance_per_account(balances).select(F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), "CURR_ACC_ID", "CA_BAL")
    return (
        debit.join(bal, "PRIMARY_ACCOUNT", "left")
        .join(card_transactions(trn), "CARD_NUM", "left")
        .select(*DEBIT_COLUMNS, "CURR_ACC_ID", "CA_BAL", *profile_columns())
    )


def card_trn_intake_from(spark, data_dir):
    return card_trn_intake(*_read(spark, data_dir, "card_trn_totals"))[0]


def debit_profile_core_from(spark, data_dir):
    return debit_profile_core(*_read(spark, data_dir, "debit_cards", "card_trn_totals", "account_balances"))


def party_portfolio_summary(debit: DataFrame, credit: DataFrame, trn: DataFrame, balances: DataFrame) -> DataFrame:
    """Per party: debit and credit cards held, debit-card transactions, the current balance
    over its distinct primary accounts, and its inactive debit cards (no transactions and a
    balance below the limit)."""
    measures = debit_card_measures(debit, trn, balances)
    d_party = debit.where(F.col("UNI_PT_KEY").isNotNull() & F.col("CARD_NUM").isNotNull()).select("UNI_PT_KEY", "CARD_NUM").distinct()
    per_card = d_party.join(measures.select("CARD_NUM", "CARD_CLASS_CODE", "n", "b"), "CARD_NUM", "left")
    inactive = (F.col("CARD_CLASS_CODE") == DEBIT_CLASS) & (F.col("n") == 0) & (F.col("b") < INACTIVE_BALANCE_LIMIT)
    debit_side = per_card.groupBy("UNI_PT_KEY").agg(
        F.count(F.lit(1)).alias("debit_cards"),
        F.sum("n").cast("bigint").alias("debit_transactions"),
        F.count_if(inactive).alias("inactive_debit_cards"),
    )
    bal = current_balance_per_account(balances).select(
        F.col("SRC_ID").alias("PRIMARY_ACCOUNT"), F.coalesce(truncate(read_comma_number("CA_BAL")), F.lit(0)).alias("b")
    )
    accounts = debit.where(F.col("UNI_PT_KEY").isNotNull() & F.col("PRIMARY_ACCOUNT").isNotNull()).select("UNI_PT_KEY", "PRIMARY_ACCOUNT").distinct()
    balance_side = accounts.join(bal, "PRIMARY_ACCOUNT", "left").groupBy("UNI_PT_KEY").agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("decimal(38,0)").alias("current_balance")
    )
    credit_side = (
        credit.where(F.col("UNI_PT_KEY").isNotNull() & F.col("CARD_NUM").isNotNull())
        .groupBy("UNI_PT_KEY").agg(F.count_distinct("CARD_NUM").alias("credit_cards"))
    )
    parties = debit.select("UNI_PT_KEY").unionByName(credit.select("UNI_PT_KEY")).where(F.col("UNI_PT_KEY").isNotNull()).distinct()
    return (
        parties.join(debit_side, "UNI_PT_KEY", "left").join(credit_side, "UNI_PT_KEY", "left").join(balance_side, "UNI_PT_KEY", "left")
        .select(
            "UNI_PT_KEY",
            F.coalesce("debit_cards", F.lit(0)).alias("debit_cards"),
            F.coalesce("credit_cards", F.lit(0)).alias("credit_cards"),
            F.coalesce("debit_transactions", F.lit(0)).cast("bigint").alias("debit_transactions"),
            F.coalesce("current_balance", F.lit(0).cast("decimal(38,0)")).alias("current_balance"),
            F.coalesce("inactive_debit_cards", F.lit(0)).alias("inactive_debit_cards"),
        )
    )


def party_portfolio_summary_from(spark, data_dir):
    return party_portfolio_summary(*_read(spark, data_dir, "debit_cards", "credit_cards", "card_trn_totals", "account_balances"))
