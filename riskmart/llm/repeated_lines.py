"""Removal of lines that many documents share.

A first pass sets the bits of every line's hash in two Bloom filters, one for lines seen once
and one for lines seen again.  A second pass sends only lines that the second filter holds to an
exact count by digest; a line found in enough documents stays in the largest ``doc_id`` alone.
The filters only save shuffling: a false hit costs one small row and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.texts import carried, map_slices, stored, work_folder

BLANKS = b" \t\n\x0b\x0c\r"
PIECE = 1 << 16
#: Largest filter, 32 MB.  Over more lines it fills up, and more lines go to the exact count.
MOST_BITS = 1 << 28
PROBES = 3
SALTS = 16


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """The line without blanks at its ends and with A-Z lower-cased; None if it is too short."""
    key = line.strip(BLANKS).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return key


def _digests(text: str | None, min_chars: int) -> list[bytes | None]:
    keys = (line_key(x, min_chars) for x in (text or "").encode().split(b"\n"))
    return [None if k is None else xxhash.xxh3_128_digest(k) for k in keys]


def _probes(digests: list[bytes], bits: int) -> np.ndarray:
    """The bits of each digest, one row for each probe."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    with np.errstate(over="ignore"):
        return np.stack([(halves[:, 0] + np.uint64(i) * (halves[:, 1] | np.uint64(1))) & np.uint64(bits - 1) for i in range(PROBES)]).astype(np.int64)


def _add(once: np.ndarray, twice: np.ndarray, digests: list[bytes], bits: int) -> None:
    """Add one document's distinct lines to the filters."""
    at = _probes(digests, bits)
    byte, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
    seen = ((once[byte] & bit) != 0).all(axis=0)
    np.bitwise_or.at(twice, byte[:, seen].ravel(), bit[:, seen].ravel())
    np.bitwise_or.at(once, byte.ravel(), bit.ravel())


def seen_again(docs: DataFrame, min_chars: int) -> tuple[bytes, int]:
    """The Bloom filter of lines that two or more documents may hold, and its number of bits."""
    lines = docs.agg(F.sum(F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1)).first()[0] or 1
    bits = min(MOST_BITS, max(PIECE * 8, 1 << (16 * int(lines) - 1).bit_length()))
    schema = "piece int, once binary, twice binary"
    arrow = pa.schema([("piece", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])

    def rows(filters: dict[int, tuple[np.ndarray, np.ndarray]]):
        for k, (once, twice) in filters.items():
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([once.tobytes()]), pa.array([twice.tobytes()])], schema=arrow)

    def fill(batches):
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for text in batch.column("text"):
                if digests := [x for x in set(_digests(text.as_py(), min_chars)) if x]:
                    _add(once, twice, digests, bits)
        yield from rows({k: (once[k * PIECE:(k + 1) * PIECE], twice[k * PIECE:(k + 1) * PIECE]) for k in range(bits // 8 // PIECE) if once[k * PIECE:(k + 1) * PIECE].any()})

    def merge(batches):
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
                if k in held:
                    before, again = held[k]
                    once, twice = before | once, again | twice | (before & once)
                held[k] = once, twice
        yield from rows(held)

    merged = docs.select("text").mapInArrow(fill, schema).repartition("piece").mapInArrow(merge, schema)
    out = bytearray(bits // 8)
    for piece, twice in merged.select("piece", "twice").toLocalIterator():  # 32 MB at most
        out[piece * PIECE:(piece + 1) * PIECE] = twice
    return bytes(out), bits


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, carry: str | None = None) -> DataFrame:
    """doc_id, text, n_lines, n_dropped: every document without the lines that others repeat.

    Lines end at a newline; a null or empty text is one empty line and comes back as it is.
    Lines whose key has ``min_chars`` code points and occurs in ``min_docs`` different
    ``doc_id`` or more are dropped from all of them but the largest.  Repeated rows of one
    ``doc_id`` count as one document and are treated alike; rows without a ``doc_id`` keep all
    their lines and count for nothing.  The column named by ``carry`` comes along unchanged.
    """
    spark = docs.sparkSession
    more = [carry] if carry else []
    docs = docs.select("doc_id", "text", *more)
    bits_of, bits = seen_again(docs.where("doc_id is not null and text is not null"), min_chars)
    shared = spark.sparkContext.broadcast(bits_of)

    def suspects():
        held = np.frombuffer(shared.value, np.uint8)

        def work(part):
            ids, found = [], []
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                if digests := [x for x in set(_digests(text, min_chars)) if x]:
                    at = _probes(digests, bits)
                    hit = ((held[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)
                    found += (again := [x for x, h in zip(digests, hit, strict=True) if h])
                    ids += [doc] * len(again)
            return {"doc_id": ids, "line": found}

        return work

    lines = stored(map_slices(docs.where("doc_id is not null and text is not null"), "doc_id long, line binary", suspects).distinct(), work_folder(spark, "repeated_lines"))
    repeated = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs).drop("n")
    # A line that very many documents hold is looked up in several tasks.
    repeated = repeated.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    drops = lines.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(repeated, ["line", "_salt"]).where("doc_id < keeper").groupBy("doc_id").agg(F.collect_list("line").alias("_drops"))

    def cut():
        def work(part):
            out = {c: part.column(c) for c in ["doc_id", *more]} | {"text": [], "n_lines": [], "n_dropped": []}
            for text, drops in zip(part.column("text").to_pylist(), part.column("_drops").to_pylist(), strict=True):
                n, dropped = (text or "").count("\n") + 1, 0
                if drops:
                    gone = set(drops)
                    kept = [x for x, d in zip(text.split("\n"), _digests(text, min_chars), strict=True) if d not in gone]
                    text, dropped = "\n".join(kept), n - len(kept)
                out["text"].append(text)
                out["n_lines"].append(n)
                out["n_dropped"].append(dropped)
            return out

        return work

    # The few lists are hashed, so whole texts need no sorting.
    schema = "doc_id long, text string, n_lines long, n_dropped long" + carried(docs, carry)
    return map_slices(docs.join(drops.hint("shuffle_hash"), "doc_id", "left"), schema, cut)
