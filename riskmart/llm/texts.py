"""Shared pieces of the text operators: Arrow batches of texts and work tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from riskmart.session import checkpoint_root

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``SLICE_BYTES`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
    start, held = 0, 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size + 64
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(df: DataFrame, schema: str, start: Callable[[], Callable[[pa.RecordBatch], dict]]) -> DataFrame:
    """Apply a function to slices of Arrow batches of ``df``.

    ``start`` runs once in each task and returns the function; that takes a slice and returns
    one list or array for each column of ``schema``.
    """
    kind: StructType = _parse_datatype_string(schema)
    arrow = to_arrow_schema(kind)

    def run(batches):
        work = start()
        for batch in batches:
            for part in slices(batch):
                out = work(part)
                yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, kind)


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """The two columns that the operators read; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)


def carried(docs: DataFrame, column: str | None) -> str:
    """The end of a schema that also holds this column of ``docs``, if any."""
    return f", {column} {docs.schema[column].dataType.simpleString()}" if column else ""


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table and read it back: the rest starts from finished rows."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
