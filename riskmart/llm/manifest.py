"""Merkle manifest of a dataset: one digest that stands for every row, with a proof for each.

Rows of a source form a tree in which each node is the digest of up to ``FAN`` nodes below it; the
roots of the sources form one more tree.  Trees are cut into blocks of ``FAN ** HEIGHT`` nodes: a task builds
a block, and the roots of the blocks are the leaves of the next layer.  A block keeps its nodes in
van Emde Boas order: the tree is cut at half its height, the upper part comes first, then each lower
part, all laid out the same way.  Any walk up therefore touches few memory blocks whatever their
size, and a node's address follows from its depth and number alone.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from riskmart.llm.shards import numbered
from riskmart.llm.texts import stored, work_folder

FAN = 16
#: Steps from a block's leaves to its root.
HEIGHT = 3
#: The number of the tree whose leaves are the roots of all others.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PACKED = "tree long, block long, single boolean, size long, first long, lifts int, nodes binary, root binary, doc_id array<long>, found array<binary>"
STEPS = "subroot string, before array<string>, after array<string>"


def tree_size(levels: int) -> int:
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Where a full tree of so many levels keeps its nodes of one depth (the root's is 0)."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, number)
    part, own = np.divmod(number, FAN ** (depth - upper))
    return tree_size(upper) + part * tree_size(levels - upper) + address(levels - upper, depth - upper, own)


def level_counts(leaves: int) -> list[int]:
    """The number of nodes of each depth, the root's first."""
    counts = [leaves]
    while counts[0] > 1:
        counts.insert(0, -(-counts[0] // FAN))
    return counts


def build(digests: np.ndarray) -> np.ndarray:
    """The nodes of a tree over these digests (rows of 32 bytes), in van Emde Boas order."""
    counts = level_counts(len(digests))
    levels, row = len(counts), digests
    nodes = np.zeros((tree_size(levels), 32), np.uint8)
    for depth in reversed(range(levels)):
        nodes[address(levels, depth, np.arange(counts[depth]))] = row
        text = row.tobytes().hex().encode()
        row = np.frombuffer(b"".join(sha256(text[i:i + 64 * FAN]).digest() for i in range(0, len(text), 64 * FAN)), np.uint8).reshape(-1, 32)
    return nodes


def steps(nodes: np.ndarray, leaves: int):
    """For each leaf, the digests before and after it in its run, and so on for each node above it."""
    counts = level_counts(leaves)
    rows = [nodes[address(len(counts), d, np.arange(counts[d]))].tobytes().hex() for d in range(len(counts) - 1, 0, -1)]
    for i in range(leaves):
        before, after = [], []
        for row in rows:
            start = i // FAN * FAN
            before.append(row[64 * start:64 * i])
            after.append(row[64 * (i + 1):64 * (start + FAN)])
            i //= FAN
        yield before, after


def fold(digest: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and the digests beside its way up."""
    for a, b in zip(before, after, strict=True):
        digest = sha256((a + digest + b).encode()).hexdigest()
    return digest


def _digests(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def build_layers(leaves: DataFrame, folder: str, height: int = HEIGHT) -> list[DataFrame]:
    """The blocks of all trees, lowest layer first.

    ``leaves`` has tree, place (from 0), size (leaves of the tree), digest, doc_id and found.
    """
    width = FAN**height

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        nodes = build(np.frombuffer(b"".join(table.column("digest").to_pylist()), np.uint8).reshape(-1, 32))
        tree, size, first = (table.column(c)[0].as_py() for c in ("tree", "size", "place"))
        # A last block with few leaves is lifted to the height of the others, by nodes without siblings.
        root, lifts = nodes[0].tobytes(), 0 if size <= width else height + 1 - len(level_counts(len(table)))
        for _ in range(lifts):
            root = sha256(root.hex().encode()).digest()
        row = [tree, first // width, size <= width, size, first, lifts, nodes.tobytes(), root, table.column("doc_id").to_pylist(), table.column("found").to_pylist()]
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, arrow, strict=True)], schema=arrow)

    arrow, layers = to_arrow_schema(_parse_datatype_string(PACKED)), []
    while True:
        of_block = leaves.withColumn("_block", F.expr(f"place div {width}")).groupBy("tree", "_block")
        layers.append(stored(of_block.applyInArrow(pack, PACKED), f"{folder}/{len(layers)}"))
        more = layers[-1].where("not single")
        if more.isEmpty():
            return layers
        leaves = more.select(
            "tree", F.col("block").alias("place"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("root").alias("digest"),
            F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("found"),
        )


def roots(layers: list[DataFrame]) -> DataFrame:
    """tree and root of every tree."""
    out = None
    for layer in layers:
        own = layer.where("single").select("tree", "root")
        out = own if out is None else out.union(own)
    return out


def unfolded(row: dict):
    """Each leaf of a block with the digests before and after it and each node up to the root of all."""
    nodes, leaves = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32), len(row["doc_id"])
    levels = len(level_counts(leaves))
    own = nodes[address(levels, levels - 1, np.arange(leaves))].tobytes().hex()
    alone = [""] * row["lifts"]
    for i, (before, after) in enumerate(steps(nodes, leaves)):
        yield own[64 * i:64 * i + 64], before + alone + row["before"], after + alone + row["after"]


def _open(batches):
    """The way up from each leaf of upper blocks."""
    for batch in batches:
        for row in batch.to_pylist():
            digests, before, after = zip(*unfolded(row), strict=True)
            n, first = len(digests), row["first"]
            lists, ids = pa.list_(pa.string()), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * n, ids), pa.array(range(first, first + n), ids), pa.array(digests), pa.array([row["subroot"]] * n, pa.string()), pa.array(before, lists), pa.array(after, lists)],
                names=["tree", "block", "digest", "subroot", "before", "after"],
            )


OPENED = f"tree long, block long, digest string, {STEPS}"


def ways_up(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with the way up from their roots; ``above`` holds it for each whole tree."""
    whole = above.select("tree", F.lit(0).cast("long").alias("block"), F.lit(True).alias("single"), "subroot", "before", "after")
    known = whole
    for layer in reversed(layers[1:]):
        ways = layer.join(known, ["tree", "block", "single"]).mapInArrow(_open, OPENED)
        known = whole.union(ways.select("tree", "block", F.lit(False), "subroot", "before", "after"))
    return layers[0].join(known, ["tree", "block", "single"])


def leaf_digest(text: str) -> Column:
    """The digest of a row's ``FIELDS``, with ``text`` in place of its own text."""
    part = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.unhex(F.sha2(F.concat(*[part(F.col(text if f == "text" else f).cast("string")) for f in FIELDS]), 256))


def check_documents(docs: DataFrame, found: str = "text", height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts in column ``found`` against it.

    Returns doc_id, leaf, subroot (of the row's source), root, proof_sha256 (digest of all digests
    beside the way up), folded_root (what follows from the text found) and verified of every row.
    A null field counts as such, not as empty; rows without a source form a tree of their own, the
    first.  Rows of a source stand in the order of doc_id, null first, and of their digests where
    that is equal, so repeated rows are leaves of their own.  An empty table gives no rows.
    """
    folder = work_folder(docs.sparkSession, "manifest")
    changed = F.when(~F.col(found).eqNullSafe(F.col("text")), leaf_digest(found))
    leaves = stored(docs.select("doc_id", "source", leaf_digest("text").alias("digest"), changed.alias("found")), f"{folder}/leaves")
    rows, _ = numbered(leaves, ["source", "doc_id", "digest"])
    sources, n = numbered(rows.groupBy("source").agg(F.min("row_number").alias("first"), F.count("*").alias("size")), ["source"])
    sources = sources.select(F.col("source").alias("_source"), "first", "size", F.col("row_number").alias("tree"))
    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("_source")))
    layers = build_layers(placed.select("tree", (F.col("row_number") - F.col("first")).alias("place"), "size", "digest", "doc_id", "found"), f"{folder}/rows", height)

    subroots = roots(layers).select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(n).cast("long").alias("size"), F.col("root").alias("digest"),
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("found"),
    )
    top = build_layers(subroots, f"{folder}/sources", height)
    root = roots(top).first()
    root = root and root["root"].hex()
    start = docs.sparkSession.range(1).select(F.lit(TOP).cast("long").alias("tree"), F.lit(None).cast("string").alias("subroot"), F.expr("cast(array() as array<string>)").alias("before"), F.expr("cast(array() as array<string>)").alias("after"))
    sites = ways_up(top, start).mapInArrow(_open, OPENED)
    above = sites.select(F.col("block").alias("tree"), F.col("digest").alias("subroot"), "before", "after")

    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                out = {"leaf": [], "proof_sha256": [], "folded_root": []}
                for now, (leaf, before, after) in zip(row["found"], unfolded(row), strict=True):
                    out["leaf"].append(leaf)
                    out["proof_sha256"].append(sha256("".join(chain.from_iterable(zip(before, after, strict=True))).encode()).hexdigest())
                    out["folded_root"].append(fold(now.hex() if now else leaf, before, after))
                n = len(out["leaf"])
                out |= {"doc_id": pa.array(row["doc_id"], pa.int64()), "subroot": [row["subroot"]] * n, "root": [root] * n, "verified": [f == root for f in out["folded_root"]]}
                yield pa.RecordBatch.from_pydict({k: out[k] for k in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")})

    return ways_up(layers, above).mapInArrow(check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
