"""Tolerant reader for ';'-separated card extracts.

Extract files have a header line; every value is read as text (leading zeros in ids stay).
A line with more fields than the header is skipped, a line with fewer is padded with NULLs.
Separators inside double-quoted values do not count.  Lines are read as text, counted and
parsed with ``from_csv`` -- a CSV read in DROPMALFORMED mode would also drop short lines, and
which lines it drops would change with the columns selected.  Values spanning several lines
inside quotes are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_QUOTED = r'"(?:[^"]|"")*"'
# Texts that extract consumers read as a missing value (the pandas CSV reader's default list).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
    "NULL", "NaN", "None", "n/a", "nan", "null",
]


def _fields(line: str, sep: str) -> list[str]:
    import csv

    return next(csv.reader([line], delimiter=sep, quotechar='"'))


def read_extract_csv(spark: SparkSession, path: str, *, sep: str = ";", columns: Sequence[str] | None = None,
                     empty_as_null: bool = True, with_position: bool = False) -> DataFrame:
    """All columns as text; ``columns`` selects a subset by header name after parsing.

    By default an empty field is missing whether quoted or not, and so are the usual missing
    tokens (``MISSING_TOKENS``: 'NA', 'null', 'nan', ...), as extract consumers expect; with
    ``empty_as_null=False`` only absent fields are missing and every text -- a quoted empty
    field ``""`` included -- is kept, which makes a file written by ``sinks.write_delimited``
    read back exactly.
    """
    raw = spark.read.text(path)
    position = F.struct(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("row"),
    )
    lines = raw.select(F.regexp_replace("value", r"\r$", "").alias("line"), position.alias("_position"))
    first = lines.select("line").limit(1).collect()
    if not first:
        raise ValueError(f"no header line in {path}")
    header_line = first[0].line
    header = [h.strip() for h in _fields(header_line, sep)]
    unquoted = F.regexp_replace("line", _QUOTED, "")
    n_seps = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(sep), F.lit("")))
    body = lines.where((F.col("line") != header_line) & (F.length("line") > 0) & (n_seps <= len(header) - 1))
    ddl = ", ".join(f"`{h}` STRING" for h in header)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    if not empty_as_null:
        options["nullValue"] = "\u0000"  # a token no extract contains: only absent fields are NULL
    parsed = body.select(F.from_csv("line", ddl, options).alias("r"), "_position")
    if empty_as_null:
        cols = [F.when(~F.col("r")[h].isin(MISSING_TOKENS), F.col("r")[h]).alias(h) for h in header]
    else:
        cols = [F.col("r")[h].alias(h) for h in header]
    out = parsed.select(*cols, "_position")
    keep = list(columns) if columns is not None else header
    return out.select(*keep, *(["_position"] if with_position else []))


def typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast the named text columns to their types by name (NULL where a value does not read);
    dates read only from 'YYYY-MM-DD'.  Other columns stay text."""
    from riskmart.functions.parsing import read_date

    def cast(c: str):
        t = types.get(c)
        if t is None:
            return F.col(c)
        return (read_date(F.col(c)) if t == "date" else F.col(c).try_cast(t)).alias(c)

    return df.select(*[cast(c) for c in df.columns])
