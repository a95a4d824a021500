"""Shuffling many small numbers as packed columns: one row for each receiving task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Kind = list[tuple[str, str]]
#: Numbers below 2 ** 48, held in eight bytes and sent in six.
SIX_BYTES = "six bytes"


def dtype(kind: Kind) -> np.dtype:
    return np.dtype([(k, "<u8" if t == SIX_BYTES else t) for k, t in kind])


def pack(column: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(column).view(np.uint8).reshape(-1, 8)[:, :6].tobytes() if kind == SIX_BYTES else column.tobytes()


def squeezed(column: np.ndarray, kind: str) -> bytes:
    return zstandard.compress(pack(column, kind), 1)


def unpack(raw: bytes, kind: str) -> np.ndarray:
    if kind != SIX_BYTES:
        return np.frombuffer(raw, kind)
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def send(df: DataFrame, kind: Kind, parts: int, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Run ``make`` on ``df``'s batches; it yields records of ``kind`` and the part each goes to."""
    names = [k for k, _ in kind]

    def run(batches):
        for rows, part in make(batches):
            order = np.argsort(part, kind="stable")
            rows, edges = rows[order], np.searchsorted(part[order], np.arange(parts + 1))
            full = np.flatnonzero(np.diff(edges)).tolist()
            if full:
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32())] + [pa.array([squeezed(rows[k][edges[i]:edges[i + 1]], t) for i in full], pa.binary()) for k, t in kind], names=["part", *names])

    return df.mapInArrow(run, "part int, " + ", ".join(f"{k} binary" for k in names)).repartitionById(parts, F.col("part"))


def received(batches: Iterator[pa.RecordBatch], kind: Kind) -> np.ndarray:
    """All records that were sent to this task."""
    columns: dict[str, list[bytes]] = {k: [] for k, _ in kind}
    for batch in batches:
        for k in columns:
            columns[k] += batch.column(k).to_pylist()
    joined = {k: unpack(b"".join(map(zstandard.decompress, columns[k])), t) for k, t in kind}
    rows = np.zeros(len(joined[kind[0][0]]), dtype(kind))
    for k, _ in kind:
        rows[k] = joined[k]
    return rows


def starts(*columns: np.ndarray) -> np.ndarray:
    """Where sorted columns begin a new group."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)
