"""Sinks that replace a stored output in full.

Each write is an overwrite of the whole output, so a job stopped half-way and run again
leaves the same content as one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def replace_catalog_table(df: DataFrame, name: str) -> None:
    """Create or replace the catalog table ``name`` with ``df``."""
    df.write.mode("overwrite").saveAsTable(name)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """Replace the delimited text output at ``path``: a header line, no index column, nothing
    between separators for NULL, ``""`` for empty text, and no whitespace trimming.  The
    output is a folder of part files written in parallel, one per partition."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
