"""Streaming readers for landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.streaming.sinks import hadoop_path


def table_stream(spark: SparkSession, folder: str, name: str | None = None, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files appended to ``folder``.

    With ``name``, the table ``<name>.parquet`` of a data folder is read: a folder of Parquet files,
    or a single file.  The schema is taken from the files already there unless given.
    """
    reader = spark.readStream
    table = folder if name is None else f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        schema = spark.read.parquet(table).schema
    if name is not None:
        fs, path = hadoop_path(spark, table)
        if fs.getFileStatus(path).isDirectory():
            folder = table
        else:  # a stream reads folders only
            reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.schema(schema).parquet(folder)
