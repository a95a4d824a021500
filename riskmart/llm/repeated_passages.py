"""Removal of byte passages that an earlier document already holds.

A passage is any string of ``LENGTH`` bytes.  The lowest hash of the shorter strings inside a
passage names it, so equal passages bear the same name wherever they stand, and a text falls into
fragments: runs of passages with one name.  Only fragments whose name occurs in several documents
are compared, each different one once.  Those of a name are laid into shards; each shard gets its
Burrows-Wheeler transform, and the transforms are merged by refining their interleaving two
symbols at a time, without sorting all suffixes again.  Once ``LENGTH`` symbols are read, the
intervals of the merged order that no boundary cuts are the repeated passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.packed import SIX_BYTES, dtype, pack, received, send, squeezed, starts, unpack
from riskmart.llm.shingles import mixed
from riskmart.llm.texts import map_slices, slices

LENGTH = 50
#: Bytes of the strings whose lowest hash names a passage.
INNER = 20
SHARD = 1 << 13
#: Symbols that are merged at once, unless one name has more; so many stay in a core's cache.
MERGED = 1 << 16
#: Spans that are sent at once.
SENT = 1 << 20
#: Ends a string; UTF-8 has no such byte.
END = 255

NAMES = [("name", SIX_BYTES), ("row", "<i8"), ("doc", "<i8")]
#: ``text`` numbers the different fragments of a packet.
PIECES = [*NAMES, ("start", "<i4"), ("size", "<i4"), ("text", "<i4")]
SPANS = [("row", "<i8"), ("start", "<i4"), ("end", "<i4")]


def fragments(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The name, first byte and number of passages of each fragment of a text."""
    n = len(raw) - INNER + 1
    if len(raw) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    eight = np.ndarray((len(raw) - 7,), "<u8", raw, strides=(1,))
    # Names of 48 bits: if two should meet by chance, their fragments are compared in vain.
    low = mixed(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:8 + n] * np.uint64(0xC2B2AE3D27D4EB4F) + mixed(eight[12:12 + n])) >> np.uint64(16)
    width, span = 1, LENGTH - INNER + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if width < span:
        low = np.minimum(low[:width - span], low[span - width:])
    start = starts(low)
    return low[start], start, np.diff(np.r_[start, len(low)])


def transform(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard and the places of its sorted suffixes.

    ``text`` holds strings that end with ``END``; ``ends`` tells the place after each.  Each
    string is read in a circle, and ``LENGTH`` symbols decide the order.  The transform holds the
    two symbols before each suffix, so that merging takes half the steps.
    """
    sizes = np.diff(np.r_[0, ends])
    first = np.repeat(ends - sizes, sizes)
    offset, size = np.arange(len(text)) - first, np.repeat(sizes, sizes)
    # Seven bytes fill the first key; then each step doubles what is compared.
    rank, width = np.zeros(len(text), np.int64), 7
    for j in range(width):
        rank = rank << 8 | text[first + (offset + j) % size]
    rank = np.unique(rank, return_inverse=True)[1]
    while width < LENGTH:
        key = rank * len(text) + rank[first + (offset + width) % size]
        order = np.argsort(key, kind="stable")
        new = np.zeros(len(text), np.int64)
        new[starts(key[order])[1:]] = 1
        rank[order] = np.cumsum(new)
        width *= 2
    order = np.argsort(rank, kind="stable")
    before = text[first + (offset - 2) % size].astype(np.uint16) << 8 | text[first + (offset - 1) % size]
    return before[order], order


def merged_groups(shards: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the shards' transforms: places in the joined texts in merged order, and group numbers.

    Suffixes of one group agree in their first ``LENGTH`` symbols.
    """
    symbols, ends = np.concatenate([b for b, _ in shards]), np.cumsum([len(b) for b, _ in shards])
    places = np.concatenate([order + end - len(order) for (_, order), end in zip(shards, ends, strict=True)])
    shard = np.repeat(np.arange(len(shards), dtype=np.uint8 if len(shards) <= 256 else np.int32), [len(b) for b, _ in shards])
    order, group = np.arange(len(symbols), dtype=np.int32), np.zeros(len(symbols), np.int32)
    numbers = order.copy()
    for _ in range(LENGTH // 2):
        next_symbols = symbols[order]
        by_symbol = np.argsort(next_symbols, kind="stable")
        origin, next_symbols, group = shard[order][by_symbol], next_symbols[by_symbol], group[by_symbol]
        new = np.zeros(len(group), bool)
        new[1:] = (next_symbols[1:] != next_symbols[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new, dtype=np.int32)
        # Each shard's own suffixes keep their order; only how the shards interleave changes.
        order = np.empty_like(order)
        order[np.argsort(origin, kind="stable")] = numbers
    return places[order], group


def least_holders(texts: list[bytes], holder: np.ndarray) -> list[np.ndarray]:
    """For each passage of each text, the smallest holder of a text that has it too."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    joined = np.full(ends[-1], END, np.uint8)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    joined[inside] = np.frombuffer(b"".join(texts), np.uint8)
    cuts = [0, *(starts(ends // SHARD)[1:]).tolist(), len(texts)]
    shards = []
    for a, b in zip(cuts, cuts[1:], strict=False):
        begin = ends[a] - sizes[a]
        shards.append(transform(joined[begin:ends[b - 1]], ends[a:b] - begin))
    places, group = merged_groups(shards)
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = (ends[owner] - 1 - np.arange(len(joined)) >= LENGTH)[places]  # passages that end inside their text
    places, group = places[whole], group[whole]
    start = starts(group)
    lowest = np.repeat(np.minimum.reduceat(holder[owner[places]], start), np.diff(np.r_[start, len(group)]))
    out = np.empty(len(joined), np.int64)
    out[places] = lowest
    return [out[e - n:e - LENGTH] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)]


def holder_runs(different: list[tuple[int, bytes]], holder: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of passages with the same smallest holder, in the given (name, fragment) pairs.

    Gives each run's first passage, the passage after its last and its holder, and the number of
    runs before each fragment.  The fragments of a name are merged with each other; a
    single one has nothing to merge with.
    """
    least = [np.full(len(t) - LENGTH + 1, h) for (_, t), h in zip(different, holder.tolist(), strict=False)]
    names = np.array([n for n, _ in different], np.uint64)
    by_name = np.argsort(names, kind="stable")
    edges = starts(names[by_name]).tolist() + [len(by_name)]
    waiting, held = [], 0
    for a, b in zip(edges, edges[1:], strict=False):
        if b - a > 1:
            waiting += by_name[a:b].tolist()
            held += sum(len(different[i][1]) + 1 for i in by_name[a:b])
        if waiting and (held >= MERGED or b == len(by_name)):
            for i, found in zip(waiting, least_holders([different[i][1] for i in waiting], holder[waiting]), strict=True):
                least[i] = found
            waiting, held = [], 0
    sizes = np.array([len(x) for x in least])
    flat, text = np.concatenate(least), np.repeat(np.arange(len(least)), sizes)
    first = starts(text, flat)
    begin = (np.cumsum(sizes) - sizes)[text[first]]
    return first - begin, np.r_[first[1:], len(flat)] - begin, flat[first], np.searchsorted(text[first], np.arange(len(least) + 1))


def covered(packets: list[dict[str, bytes]]):
    """Spans of the fragments in ``packets`` that lie in passages of a smaller document.

    A packet holds the records of a slice of texts and each of its different fragments once.  All
    packets stay compressed but the one that is read, so a passage that very many documents share
    costs a few bytes for each of them.
    """
    numbers: dict[tuple[int, bytes], int] = {}
    holder, kinds = np.zeros(0, np.int64), []
    for packet in packets:
        rows, joined = _unpacked(packet), zstandard.decompress(packet["bytes"])
        _, first, own = np.unique(rows["text"], return_index=True, return_inverse=True)
        ends = np.cumsum(rows["size"][first], dtype=np.int64).tolist()
        texts = [joined[a:b] for a, b in zip([0, *ends], ends, strict=False)]
        kind = np.array([numbers.setdefault(k, len(numbers)) for k in zip(rows["name"][first].tolist(), texts, strict=True)], np.int32)[own]
        if len(holder) < len(numbers):
            holder = np.r_[holder, np.full(2 * len(numbers) - len(holder), np.iinfo(np.int64).max)]
        np.minimum.at(holder, kind, rows["doc"])
        kinds.append(zstandard.compress(kind.tobytes(), 1))
    if not numbers:
        return
    start, end, least, runs = holder_runs(list(numbers), holder)
    for packet, kind in zip(packets, kinds, strict=True):
        rows, kind = _unpacked(packet), np.frombuffer(zstandard.decompress(kind), np.int32)
        each = runs[kind + 1] - runs[kind]
        row = np.repeat(np.arange(len(rows)), each)
        run = np.arange(len(row)) + np.repeat(runs[kind] - (np.cumsum(each) - each), each)
        hit = least[run] < rows["doc"][row]
        row, run = row[hit], run[hit]
        out = np.zeros(len(row), SPANS)
        out["row"], out["start"], out["end"] = rows["row"][row], rows["start"][row] + start[run], rows["start"][row] + end[run] + LENGTH - 1
        yield out


def _unpacked(packet: dict[str, bytes]) -> np.ndarray:
    columns = {k: unpack(zstandard.decompress(packet[k]), t) for k, t in PIECES}
    rows = np.zeros(len(columns["row"]), dtype(PIECES))
    for k, column in columns.items():
        rows[k] = column
    return rows


def _by_row(rows: np.ndarray, parts: int) -> np.ndarray:
    return (rows["row"].astype(np.uint64) % np.uint64(parts)).astype(np.int64)


def _per_row(rows: np.ndarray, kinds: dict[str, str]):
    """One record for each text, with its entries packed."""
    rows = rows[np.argsort(rows["row"], kind="stable")]
    edges = [*starts(rows["row"]).tolist(), len(rows)]
    for i in range(0, len(edges) - 1, 5000):
        own = edges[i:i + 5001]
        packed = [pa.array([pack(rows[c][a:b], kinds[c]) for a, b in zip(own, own[1:], strict=False)], pa.binary()) for c in kinds]
        yield pa.RecordBatch.from_arrays([pa.array(rows["row"][own[:-1]].copy()), *packed], names=["row", *kinds])


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (bytes) of every row.

    A byte goes if it lies in a string of ``LENGTH`` bytes that also starts in a document with a
    smaller ``doc_id``; all strings are judged on the texts as given, and none crosses from one
    text to another.  A null text is empty.  Rows of one ``doc_id`` don't count against each
    other; those without one stay whole and count for nothing.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    dealt = texts.repartition(parts, "row")

    def name(batches):
        for batch in batches:
            for part in slices(batch):
                out = []
                for doc, row, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "row", "text")), strict=True):
                    if doc is not None:
                        names = np.unique(fragments(text)[0])
                        rows = np.zeros(len(names), dtype(NAMES))
                        rows["name"], rows["row"], rows["doc"] = names, row, doc
                        out.append(rows)
                if out:
                    rows = np.concatenate(out)
                    yield rows, (rows["name"] % np.uint64(parts)).astype(np.int64)

    def share(batches):
        rows = received(batches, NAMES)
        rows = rows[np.argsort(rows["name"], kind="stable")]
        if len(rows):
            start = starts(rows["name"])
            several = np.minimum.reduceat(rows["doc"], start) < np.maximum.reduceat(rows["doc"], start)
            rows = rows[np.repeat(several, np.diff(np.r_[start, len(rows)]))]
            yield rows, _by_row(rows, parts)

    def shared_names(batches):
        yield from _per_row(received(batches, NAMES), {"name": SIX_BYTES})

    def cut_out(batches):
        squeeze = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for part in slices(batch):
                out, found = [], []
                for doc, row, text, names in zip(*(part.column(c).to_pylist() for c in ("doc_id", "row", "text", "name")), strict=True):
                    own, start, count = fragments(text)
                    take = np.isin(own, unpack(names, SIX_BYTES))
                    rows = np.zeros(int(take.sum()), dtype(PIECES))
                    rows["name"], rows["row"], rows["doc"], rows["start"], rows["size"] = own[take], row, doc, start[take], count[take] + LENGTH - 1
                    out.append(rows)
                    found += [text[a:a + n] for a, n in zip(rows["start"].tolist(), rows["size"].tolist(), strict=True)]
                rows = np.concatenate(out)
                part_of = (rows["name"] % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part_of, kind="stable")
                edges = np.searchsorted(part_of[order], np.arange(parts + 1))
                full = np.flatnonzero(np.diff(edges)).tolist()
                order = [order[edges[i]:edges[i + 1]] for i in full]
                once = []
                for o in order:
                    different: dict[tuple[int, bytes], int] = {}
                    rows["text"][o] = [different.setdefault((n, found[j]), len(different)) for n, j in zip(rows["name"][o].tolist(), o.tolist(), strict=True)]
                    once.append(squeeze(b"".join([t for _, t in different])))
                columns = [pa.array([squeezed(rows[k][o], t) for o in order], pa.binary()) for k, t in PIECES]
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *columns, pa.array(once, pa.binary())], names=["part", *(k for k, _ in PIECES), "bytes"])

    def compare(batches):
        held, size = [], 0
        for spans in covered([packet for batch in batches for packet in batch.to_pylist()]):
            held.append(spans)
            size += len(spans)
            if size >= SENT:
                yield (out := np.concatenate(held)), _by_row(out, parts)
                held, size = [], 0
        if size:
            yield (out := np.concatenate(held)), _by_row(out, parts)

    def spans_of(batches):
        yield from _per_row(received(batches, SPANS), {"start": "<i4", "end": "<i4"})

    named = send(send(dealt, NAMES, parts, name), NAMES, parts, share).mapInArrow(shared_names, "row long, name binary")
    pieces = dealt.join(named.hint("shuffle_hash"), "row")
    sent = pieces.mapInArrow(cut_out, "part int, " + ", ".join(f"{k} binary" for k, _ in PIECES) + ", bytes binary").repartitionById(parts, F.col("part"))
    spans = send(sent, SPANS, parts, compare).mapInArrow(spans_of, "row long, start binary, end binary")

    def cut():
        def work(part):
            out = {"doc_id": part.column("doc_id"), "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, start, end in zip(*(part.column(c).to_pylist() for c in ("text", "start", "end")), strict=True):
                kept, n = text, 0
                if start:
                    edge = np.zeros(len(text) + 1, np.int64)
                    np.add.at(edge, np.frombuffer(start, "<i4"), 1)
                    np.add.at(edge, np.frombuffer(end, "<i4"), -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    kept, n = np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                for k, v in (("n_bytes", len(text)), ("n_removed", len(text) - len(kept)), ("n_spans", n), ("kept", kept)):
                    out[k].append(v)
            return out

        return work

    return map_slices(dealt.join(spans.hint("shuffle_hash"), "row", "left"), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", cut)
