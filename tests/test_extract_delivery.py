"""The debit profile from a delivery of ';' extract files equals the in-memory product."""

import dataclasses
import tempfile

from pyspark.sql import functions as F

from riskmart import jobs
from riskmart.plans import card_products as C
from riskmart.plans.products import debit_extracts
from riskmart.sources.csv import MISSING_TOKENS, read_extract_csv
from riskmart.sources.sinks import write_delimited


def test_debit_profile_from_extract_files(spark, data_root):
    d = f"{data_root}/sf0.001"
    extracts = debit_extracts(spark, d)
    delivery = tempfile.mkdtemp(prefix="delivery-")
    for name, cols in C.EXTRACT_COLUMNS.items():
        df = getattr(extracts, name)
        if name in C.POSITIONED:  # keep file order: one ordered file
            df = df.orderBy("_position").coalesce(1)
        write_delimited(df.select(*(cols or df.columns)) if cols else df.drop("_position"), f"{delivery}/{name}")
    out = tempfile.mkdtemp(prefix="profile-")
    counts = jobs.run_debit_profile_extracts(spark, delivery, out)
    written = read_extract_csv(spark, f"{out}/debit_profile/*.csv", empty_as_null=False)
    # Reading an extract file treats missing-value tokens as missing; so must the expectation.
    def as_read(df):
        return df.select(*[F.when(~F.col(c).isin(MISSING_TOKENS), F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])

    read_back = dataclasses.replace(extracts, **{f.name: as_read(getattr(extracts, f.name)) for f in dataclasses.fields(extracts) if getattr(extracts, f.name) is not None})
    expected = C.debit_profile(read_back)
    as_text = expected.select(*[expected[c].cast("string").alias(c) for c in expected.columns])
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, as_text.collect()), key=repr)
    assert counts["rows"] == expected.count() >= spark.read.parquet(f"{d}/debit_cards.parquet").count()
    assert counts["OTHER_PRODUCTS"] == expected.where("OTHER_PRODUCTS = '1'").count()
    cards = spark.read.parquet(f"{d}/debit_cards.parquet")
    assert [counts[k] for k in ("cards", "parties", "cifs")] == [cards.select(c).na.drop().distinct().count() for c in ("CARD_NUM", "UNI_PT_KEY", "CIF")]
    assert counts["balance_unmatched"] == expected.where("SRC_ID IS NULL").count()
