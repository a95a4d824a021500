"""Document fingerprints: the lowest hashes of a text's word shingles.

A fingerprint is the sorted list of the ``SIZE`` lowest shingle hashes, written in base64.  Those
of several parts merge into the fingerprint of all parts together, and two of them estimate how
alike their texts are, how much of one lies in the other, and how many shingles a text has.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.shingles import shingle_set
from riskmart.llm.texts import map_slices, slices

SIZE = 128


def write(lowest: np.ndarray) -> str:
    return b64encode(lowest.astype(">u8").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), ">u8").astype(np.uint64)


def sketch(text: str | None) -> np.ndarray:
    return shingle_set(text)[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two parts taken together."""
    return np.union1d(a, b)[:SIZE]


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shared part of all shingles of both; 1 for two texts without words."""
    both = merge(a, b)
    return float(np.isin(np.intersect1d(a, b, assume_unique=True), both).sum() / len(both)) if len(both) else 1.0


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of different shingles; exact below ``SIZE``."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) * 2.0**64 / (float(a[-1]) + 1)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated part of a's shingles that b has too; 1 if a has none."""
    if not len(a):
        return 1.0
    like = resemblance(a, b)
    return min(1.0, like / (1 + like) * (distinct_shingles(a) + distinct_shingles(b)) / distinct_shingles(a))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id, text and next_text: the text of the next document by descending ``doc_id``.

    The last document's next is the first.  Rows of one ``doc_id`` follow each other by text,
    rows without one come last.  Ranges of ids are sorted side by side; each also gets a copy of
    the row that follows its last one, so whole texts are shuffled once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key"))
    cuts = np.unique(np.array(docs.select("doc_id").approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.1 / parts), np.int64)) if parts > 1 else np.zeros(0, np.int64)

    @F.pandas_udf("int")
    def block(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, key.to_numpy(), side="right"))

    # One number for each range: its highest id, whose text follows the last row of the range above.
    tops = sorted(map(tuple, docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("_key")).groupBy(block("_key").alias("b")).agg(F.max("_key")).collect()))
    heads = [(above[0], top) for (_, top), above in zip(tops, tops[1:] + tops[:1], strict=True)]
    heads = spark.createDataFrame(heads, "_block int, _key long")
    guests = rows.join(F.broadcast(heads), "_key").groupBy("_block").agg(F.min("text").alias("text"))
    dealt = rows.withColumn("_block", block("_key")).withColumn("_guest", F.lit(False)).unionByName(
        guests.select("_block", "text", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("_key"), F.lit(True).alias("_guest"))
    )
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("next_text", pa.string())])

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: tuple | None = None
        for batch in batches:
            for part in slices(batch):
                out: tuple[list, list, list] = ([], [], [])
                for doc, text, guest in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "_guest")), strict=True):
                    if last:
                        for column, value in zip(out, (*last, text), strict=True):
                            column.append(value)
                    last = None if guest else (doc, text)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema, strict=True)], schema=schema)

    ordered = dealt.repartition(parts, "_block").sortWithinPartitions("_block", "_guest", F.desc("_key"), "text")
    return ordered.select("doc_id", "text", "_guest").mapInArrow(follow, "doc_id long, text string, next_text string")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited form of it, with their likeness.

    The edited text has its last half (rounded down) replaced by as many first characters of the
    next document, or all if there are fewer.  Null texts count as empty; a table of one row is
    its own next.  Returns doc_id, n_chars, edited (text), fingerprint, edited_fingerprint,
    near_edited, near_next and n_shingles (estimated).
    """
    fields = "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, n_shingles double"
    def start():
        held: dict[str, np.ndarray] = {}

        def work(part):
            out = {k.split()[0]: [] for k in fields.split(", ")} | {"doc_id": part.column("doc_id")}
            for text, following in zip(part.column("text").to_pylist(), part.column("next_text").to_pylist(), strict=True):
                half = len(text) // 2
                edited = text[:len(text) - half] + following[:half]
                own = held.get(text)
                own = sketch(text) if own is None else own
                then = sketch(following)
                held.clear()
                held[following] = then  # the next row's own text
                other = sketch(edited)
                for k, v in (("n_chars", len(text)), ("edited", edited), ("fingerprint", write(own)), ("edited_fingerprint", write(other)), ("near_edited", resemblance(own, other)), ("near_next", resemblance(own, then)), ("n_shingles", distinct_shingles(own))):
                    out[k].append(v)
            return out

        return work

    return map_slices(with_next_text(docs), fields, start)
