"""Sinks for streaming jobs: whole-table replacement and keyed upserts.

A target folder holds parts (Parquet folders) and a ``_commits`` folder with one small file per
commit, which lists the parts that make up the table.  A commit file gets its final name only
when it is complete, so a stop at any moment leaves the table as the commit before it named it.

An upsert stores each batch as a part of its own, with one row per key.  Readers merge the parts;
after ``MERGE_AFTER`` parts the next batch writes them as one.  Per key the largest row wins
whatever order rows arrive in, so storing a batch twice, or reading all input again under a new
checkpoint, changes nothing: no batch is ever skipped.

Parts that a merge replaced stay for ``KEEP_SECONDS``, for readers that still use them.  A sink
deletes only what it wrote itself; parts that an earlier run of the job left stay.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.choose import last_by

COMMITS = "_commits"
MERGE_AFTER = 20
KEEP_SECONDS = 24 * 3600


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as that system's own object."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, target: str) -> dict | None:
    """The last commit (``version``, ``parts``, ``key``, ``latest``), or None before the first."""
    fs, folder = hadoop_path(spark, f"{target}/{COMMITS}")
    if not fs.exists(folder):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    versions = [int(n) for n in names if n.isdigit()]
    if not versions:
        return None
    stream = fs.open(hadoop_path(spark, f"{target}/{COMMITS}/{max(versions)}")[1])
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _commit(spark: SparkSession, target: str, commit: dict) -> str:
    final = f"{target}/{COMMITS}/{commit['version']}"
    fs, unfinished = hadoop_path(spark, f"{target}/{COMMITS}/.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(json.dumps(commit).encode("utf-8"))
    finally:
        out.close()
    if not fs.rename(unfinished, hadoop_path(spark, final)[1]):
        raise RuntimeError(f"{final} exists: another stream writes to this table")
    return final


def _merged(rows: DataFrame, key: Sequence[str], latest: Sequence[str]) -> DataFrame:
    values = [c for c in rows.columns if c not in key]
    return last_by(rows, key, [F.col(c) for c in latest], values).select(rows.columns)


def read_snapshot(spark: SparkSession, target: str) -> DataFrame | None:
    """The table as of its last commit, or None before the first."""
    commit = committed(spark, target)
    if commit is None:
        return None
    rows = spark.read.parquet(*[f"{target}/{part}" for part in commit["parts"]])
    return rows if len(commit["parts"]) == 1 else _merged(rows, commit["key"], commit["latest"])


class ReplaceTable:
    """foreachBatch sink that replaces the stored table with each batch's complete result."""

    def __init__(self, target: str):
        self.target, self.key, self.latest = target, [], []
        self.written: set[str] = set()
        self.replaced: list[tuple[float, str]] = []

    def store(self, batch: DataFrame, before: dict | None) -> tuple[DataFrame, list[str]]:
        """The rows of the new part, and the parts that stay beside it."""
        return batch, []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = committed(spark, self.target)
        rows, kept = self.store(batch, before)
        version = before["version"] + 1 if before else 0
        part = f"part-{version}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.target}/{part}")
        commit = _commit(spark, self.target, {"version": version, "parts": [*kept, part], "key": self.key, "latest": self.latest})
        self.written |= {f"{self.target}/{part}", commit}
        if before:
            gone = [p for p in before["parts"] if p not in kept] + [f"{COMMITS}/{before['version']}"]
            self._clean(spark, [f"{self.target}/{p}" for p in gone])

    def _clean(self, spark: SparkSession, replaced: list[str]) -> None:
        """Delete what this sink wrote and has replaced for longer than readers need it."""
        now = time.monotonic()
        self.replaced += [(now, path) for path in replaced if path in self.written]
        for since, path in [r for r in self.replaced if now - r[0] > KEEP_SECONDS]:
            fs, p = hadoop_path(spark, path)
            fs.delete(p, True)
            self.written.discard(path)
            self.replaced.remove((since, path))


class KeyedUpsert(ReplaceTable):
    """foreachBatch sink keeping one row per ``key``: the one with the largest values in the
    columns ``latest``, compared in their order, NULLs lowest."""

    def __init__(self, target: str, key: Sequence[str], latest: Sequence[str], columns: Sequence[str]):
        super().__init__(target)
        self.key, self.latest, self.columns = list(key), list(latest), list(columns)

    def store(self, batch: DataFrame, before: dict | None) -> tuple[DataFrame, list[str]]:
        rows, parts = batch.select(*self.columns), before["parts"] if before else []
        if len(parts) < MERGE_AFTER:
            return _merged(rows, self.key, self.latest), parts
        stored = batch.sparkSession.read.parquet(*[f"{self.target}/{p}" for p in parts])
        return _merged(stored.select(*self.columns).unionByName(rows), self.key, self.latest), []
