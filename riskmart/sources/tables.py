"""Landing-table readers.

Tables are stored one folder (or file) of Parquet per name under a data folder.  Readers are
lazy: column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSITION = "_position"


CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str, *, with_position: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``: a folder holding ``<name>.parquet``, or
    ``catalog:<database>`` for tables laid out by ``sources.layout.bucket_landing_tables``.

    ``with_position`` adds ``_position``, a struct of the source file path and the row's index
    inside that file, so "first row in file order" can be chosen with a plain ``min`` after
    any shuffle.  The index comes from the Parquet reader itself, so it is exact however the
    file is split into tasks.
    """
    if data_dir.startswith(CATALOG_PREFIX):
        df = spark.table(f"`{data_dir[len(CATALOG_PREFIX):]}`.`{name}`")
    else:
        df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return with_file_position(df) if with_position else df


def with_file_position(df: DataFrame) -> DataFrame:
    """Attach ``_position`` (file path, row index within the file) to a file-backed DataFrame."""
    return df.withColumn(
        POSITION,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
