"""Exact join of documents whose word shingles are alike, by partitions of the shingle universe.

Two sets with a Jaccard similarity of 0.75 or more differ in a seventh of their summed sizes at
most.  The universe of shingle hashes is cut into segments, more of them for larger sets, so that
two such sets must agree in whole segments.  Each non-empty segment of a set gives a signature.
Since only so many segments can differ, a set need be looked up by its rarest signatures alone;
a set that shares too few signatures with any other is done.  Sets with too few filled segments
also give the signatures of their segments with one shingle left out.  All sets of a signature are
verified against one leader; those that remain apart are split by finer segments before they are
paired, so that a template in many texts doesn't make pairs of them all.
"""

from __future__ import annotations

from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.shingles import mixed, shingle_set
from riskmart.llm.texts import map_slices, slices, stored, work_folder
from riskmart.operators.components import connected_components

#: Spare of a set that is looked up by all its signatures.
ALL = -(1 << 24)
#: Rank of signatures that fill a good part of some slice of texts.
VERY_COMMON = 1 << 30
#: Size classes for each doubling of the size, where sets are compared by single shingles.
CLASSES = 16
ENTRIES = (("signature", "<u8"), ("owner", "<i8"), ("spare", "<i4"), ("sets", "<i4"))
BLOCK = "part int, signature binary, owner binary, spare binary, sets binary"


@lru_cache(maxsize=None)
def segments(band: int) -> int:
    """The number of segments for sets of 2**band to 2**(band+1) - 1 shingles.

    It is the one with the least expected signatures: a filled segment costs one, and a set with
    too few of them costs one more for each shingle.  A fifth more than needed are asked for, so
    that common signatures can be passed over.
    """
    n = (2 << band) - 1
    need = 1.2 * (2 * n // 7 + 1)

    def cost(m: int) -> float:
        empty = exp(-n / m)
        filled, spread = m * (1 - empty), sqrt(max(m * empty * (1 - (1 + n / m) * empty), 0.01))
        short = 1 / (1 + exp(min(50.0, 1.7 * (filled - need) / spread)))
        return filled + 2 * n * short

    return min((max(1, round(n * k / 20)) for k in range(5, 100)), key=cost)


def signatures(shingles: np.ndarray, band: int) -> tuple[np.ndarray, int]:
    """A set's signatures among sets of this band, and how many of them it can spare."""
    n, m = len(shingles), segments(band)
    largest = min(4 * n // 3, (2 << band) - 1)
    differ = (n + largest) // 7
    place = ((shingles >> np.uint64(32)) * np.uint64(m)) >> np.uint64(32)
    start = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    sizes = np.diff(np.r_[start, n])
    parts, salt = mixed(shingles ^ np.uint64(band + 1)), np.uint64(band)
    sums = np.add.reduceat(parts, start)
    spare = len(start) - (differ + 1)
    if spare >= 0:
        return mixed(sums + salt), spare
    less = (np.repeat(sums, sizes) - parts)[np.repeat(sizes, sizes) > 1]
    found = [sums, less]
    if (sizes > 1).sum() + len(sizes) <= differ:
        found.append(parts)  # the rare set whose shingles crowd into very few segments
    return np.unique(mixed(np.concatenate(found) + salt)), ALL


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit id of the set; equal sets have equal ids."""
    return int(mixed(np.array([mixed(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 1,024 bins, as 16 numbers of 64 bits.

    Two sets differ in at least as many shingles as their parities do.
    """
    odd = np.bincount((shingles & np.uint64(1023)).astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _entries_of(texts: list) -> np.ndarray:
    """All signatures of the different sets in a slice of texts."""
    found: dict[int, np.ndarray] = {}
    for text in texts:
        own = shingle_set(text)
        if len(own):
            found.setdefault(set_id(own), own)
    out = []
    for owner, own in found.items():
        band = len(own).bit_length() - 1
        # A set also meets larger ones of the next band if it comes near enough.
        for view in (0, 1) if 4 * len(own) // 3 >= 2 << band else (0,):
            signs, spare = signatures(own, band + view)
            rows = np.zeros(len(signs), list(ENTRIES))
            rows["signature"], rows["owner"], rows["spare"] = signs, owner, 2 * spare + view
            out.append(rows)
    return np.concatenate(out) if out else np.zeros(0, list(ENTRIES))


ARROW = pa.schema([("part", pa.int32())] + [(k, pa.binary()) for k, _ in ENTRIES])


def _dealt(rows: np.ndarray, part: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row of packed columns for each part that has entries."""
    order = np.argsort(part, kind="stable")
    rows, edges = rows[order], np.searchsorted(part[order], np.arange(parts + 1))
    full = [i for i in range(parts) if edges[i] < edges[i + 1]]
    columns = [pa.array(full, pa.int32())] + [pa.array([rows[k][edges[i]:edges[i + 1]].tobytes() for i in full], pa.binary()) for k, _ in ENTRIES]
    return pa.RecordBatch.from_arrays(columns, schema=ARROW)


def _gathered(batches) -> np.ndarray:
    out = []
    for batch in batches:
        for row in batch.to_pylist():
            rows = np.zeros(len(row["owner"]) // 8, list(ENTRIES))
            for k, kind in ENTRIES:
                rows[k] = np.frombuffer(row[k], kind)
            out.append(rows)
    return np.concatenate(out) if out else np.zeros(0, list(ENTRIES))


def _by_owner(rows: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(rows["owner"].view(np.uint64) if rows["owner"].flags.c_contiguous else rows["owner"].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)


def candidates(docs: DataFrame) -> DataFrame:
    """(signature, owner): the rarest shared signatures of every set that may have a similar one."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def sign(batches):
        for batch in batches:
            for part in slices(batch):
                rows = _entries_of(part.column("text").to_pylist())
                if not len(rows):
                    continue
                _, at, counts = np.unique(rows["signature"], return_inverse=True, return_counts=True)
                # What fills much of a slice stays with its owners; one marker tells the others.
                common = counts[at] > max(64, len(np.unique(rows["owner"])) // 8)
                rows["sets"][common] = VERY_COMMON
                marks = np.unique(rows[common][["signature"]])
                markers = np.zeros(len(marks), list(ENTRIES))
                markers["signature"], markers["sets"] = marks["signature"], VERY_COMMON
                to = np.where(common, _by_owner(rows, parts), (rows["signature"] % np.uint64(parts)).astype(np.int64))
                yield _dealt(np.concatenate([rows, markers]), np.concatenate([to, (markers["signature"] % np.uint64(parts)).astype(np.int64)]), parts)

    def count(batches):
        rows = _gathered(batches)
        known = (rows["sets"] == VERY_COMMON) & (rows["owner"] != 0)
        through, rows = rows[known], rows[~known]
        rows = rows[np.lexsort((rows["spare"], rows["owner"], rows["signature"]))]
        new = np.r_[True, rows["signature"][1:] != rows["signature"][:-1]] if len(rows) else np.zeros(0, bool)
        if len(rows):
            fresh = new | np.r_[True, (rows["owner"][1:] != rows["owner"][:-1]) | (rows["spare"][1:] != rows["spare"][:-1])]
            start = np.flatnonzero(new)
            counts = np.add.reduceat(fresh.astype(np.int64), start)
            counts[np.maximum.reduceat(rows["sets"], start) == VERY_COMMON] = VERY_COMMON
            rows["sets"] = np.repeat(counts, np.diff(np.r_[start, len(rows)]))
            rows = rows[fresh & (rows["sets"] > 1) & (rows["owner"] != 0)]
        rows = np.concatenate([rows, through])
        if len(rows):
            yield _dealt(rows, _by_owner(rows, parts), parts)

    def choose(batches):
        rows = _gathered(batches)
        if not len(rows):
            return
        rows = rows[np.lexsort((rows["signature"], rows["sets"], rows["spare"], rows["owner"]))]
        same = np.r_[False, (rows["owner"][1:] == rows["owner"][:-1]) & (rows["spare"][1:] == rows["spare"][:-1])]
        rows = rows[~(same & np.r_[False, rows["signature"][1:] == rows["signature"][:-1]])]
        start = np.flatnonzero(np.r_[True, (rows["owner"][1:] != rows["owner"][:-1]) | (rows["spare"][1:] != rows["spare"][:-1])])
        sizes = np.diff(np.r_[start, len(rows)])
        taken = np.arange(len(rows)) - np.repeat(start, sizes) < np.repeat(sizes - (rows["spare"][start] >> 1), sizes)
        rows = rows[taken]
        for i in range(0, len(rows), 100_000):
            some = rows[i:i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some["signature"].astype(np.int64)), pa.array(np.ascontiguousarray(some["owner"]))], names=["signature", "owner"])

    deal = lambda df: df.repartitionById(parts, F.col("part"))
    return deal(deal(docs.select("text").mapInArrow(sign, BLOCK)).mapInArrow(count, BLOCK)).mapInArrow(choose, "signature long, owner long")


def fine_signatures(sets: DataFrame, per_cent: int) -> DataFrame:
    """(own, other, shingle, owner, component): signatures from segments of one shingle each.

    A text template held by many sets fills whole segments in all of them, though the sets differ
    elsewhere.  With one shingle to a segment, only the shingles that some other component has too
    can be shared, and a set with fewer of them than a similar set must share is done.  The others
    are looked up by the rarest.  How many must be shared depends on both sizes, so that is settled
    for each size class of the ``other`` set.
    """
    size_class = lambda n: F.floor(CLASSES * F.log2(n)).cast("int")
    each = sets.select("owner", "component", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    shared = each.join(held.where("_low <> _high").select("shingle", "sets"), "shingle")
    shared = shared.groupBy("owner").agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("rare"))
    n = F.col("n")
    smallest, largest = F.ceil(n * per_cent / 100), F.floor(n * 100 / per_cent)
    one = sets.select("owner", "component", F.size("shingles").alias("n")).join(shared, "owner")
    one = one.withColumn("other", F.explode(F.sequence(size_class(smallest), size_class(largest))))
    least = F.greatest(smallest, F.pow(F.lit(2.0), F.col("other") / CLASSES))
    # A millionth less, against rounding.
    common = F.ceil((n + least) * per_cent / (100 + per_cent) - 1e-6).cast("int")
    one = one.withColumn("take", F.size("rare") - common + 1).where("take > 0")
    return one.select(size_class(n).alias("own"), "other", F.explode(F.slice("rare", F.lit(1), F.col("take"))).alias("s"), "owner", "component").select("own", "other", "s.shingle", "owner", "component")


def pairs_apart(views: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components with a common signature.

    The members of a signature's largest component only meet those of the others, never each other.
    """
    key = ["low", "high", "shingle"]
    views = views.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    sizes = views.groupBy(*key, "component").agg(F.count("*").alias("_sets"))
    main = sizes.groupBy(*key).agg(F.max_by("component", F.struct("_sets", "component")).alias("main"), F.count("*").alias("_components")).where("_components > 1")
    several = views.join(main.drop("_components"), key)
    few = several.where("component <> main").select(F.col("own").alias("other"), F.col("other").alias("own"), "shingle", F.col("owner").alias("_x"), F.col("component").alias("_c"))
    met = several.join(few, ["own", "other", "shingle"]).where("component <> _c")
    return met.select(F.least("owner", "_x").alias("a"), F.greatest("owner", "_x").alias("b")).distinct()


def similar_documents(docs: DataFrame, per_cent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more are
    linked; ``component_id`` is the smallest ``doc_id`` that links lead to.  A text of fewer than
    five words is one shingle.  One without words, or null, is linked with nothing.  Rows of one
    ``doc_id`` are linked by their texts alone.  Rows without an id link nothing; they get the
    component of a row with the same shingles, or null.
    """
    if per_cent != 75:
        raise ValueError("the segments are laid out for 75 per cent")
    spark = docs.sparkSession
    work = work_folder(spark, "similar_documents")
    texts = docs.select("doc_id", "text")

    def measure():
        def run(part):
            sets = [shingle_set(t) for t in part.column("text").to_pylist()]
            return {"doc_id": part.column("doc_id"), "n_shingles": list(map(len, sets)), "owner": [set_id(s) if len(s) else None for s in sets]}

        return run

    members = stored(map_slices(texts, "doc_id long, n_shingles long, owner long", measure), f"{work}/members")
    found = stored(candidates(texts), f"{work}/candidates")
    nodes = stored(found.select("owner").distinct(), f"{work}/nodes")

    def shingles():
        def run(part):
            sets = [shingle_set(t) for t in part.column("text").to_pylist()]
            # The set's own id: a doc_id may stand for several texts.
            return {"owner": [set_id(s) if len(s) else None for s in sets], "shingles": [s.view(np.int64) for s in sets], "parities": list(map(parities, sets))}

        return run

    one_each = members.where("owner is not null and doc_id is not null").groupBy("owner").agg(F.min("doc_id").alias("doc_id"))
    wanted = one_each.join(nodes, "owner").hint("shuffle_hash")
    sets = stored(map_slices(texts.join(wanted, "doc_id"), "owner long, shingles array<long>, parities array<long>", shingles).dropDuplicates(["owner"]), f"{work}/sets")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) with whether they are linked."""
        both = pairs.join(sets.select(F.col("owner").alias("a"), F.col("shingles").alias("_a")), "a").join(sets.select(F.col("owner").alias("b"), F.col("shingles").alias("_b")), "b")
        shared = F.size(F.array_intersect("_a", "_b"))
        return stored(both.select("a", "b", (100 * shared >= per_cent * (F.size("_a") + F.size("_b") - shared)).alias("linked")), f"{work}/{name}")

    def labels(tested: DataFrame) -> DataFrame:
        links = tested.where("linked")
        return connected_components(nodes.withColumnRenamed("owner", "node"), links.select(F.col("a").alias("node"), F.col("a").alias("key")).union(links.select(F.col("b"), F.col("a"))))

    # First every set meets one leader of each signature, which joins large groups of near copies.
    # The set with the most shared signatures leads: among edited copies that is the least edited.
    central = found.groupBy("owner").agg(F.count("*").alias("_shares"))
    lead = found.join(central, "owner").groupBy("signature").agg(F.max_by("owner", F.struct("_shares", "owner")).alias("a"))
    tested = verified(found.join(lead, "signature").where("a <> owner").select("a", F.col("owner").alias("b")).distinct(), "tested")
    component = labels(tested)

    # Sets with a common signature have met the same leader.  Those still apart go on to finer segments.
    placed = tested.select("a", F.col("b").alias("owner")).join(component.withColumnRenamed("node", "owner"), "owner")
    split = placed.groupBy("a").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low <> _high").select("a")
    apart = stored(placed.join(split, "a").select("owner", "component").distinct(), f"{work}/apart")
    views = stored(fine_signatures(apart.join(sets, "owner"), per_cent), f"{work}/fine")
    parity = lambda side: sets.select(F.col("owner").alias(side), F.col("parities").alias(f"_{side}"), F.size("shingles").alias(f"_n{side}"))
    both = pairs_apart(views).join(parity("a"), "a").join(parity("b"), "b")
    differ = F.aggregate(F.zip_with("_a", "_b", lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, n: s + n)
    most = (100 - per_cent) * (F.col("_na") + F.col("_nb"))
    pairs = both.where(((100 + per_cent) * F.abs(F.col("_na") - F.col("_nb")) <= most) & ((100 + per_cent) * differ <= most)).select("a", "b")
    more = verified(pairs, "tested_apart")
    if not more.where("linked").isEmpty():
        component = labels(tested.unionByName(more))

    lowest = one_each.join(component.withColumnRenamed("node", "owner"), "owner", "left").withColumn("component", F.coalesce("component", "owner"))
    first = lowest.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = lowest.join(first, "component").select("owner", "component_id")
    return members.join(named, "owner", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
