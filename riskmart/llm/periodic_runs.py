"""Stretches of a text that repeat themselves, such as a sentence printed over and over.

A run is a stretch of words with a smallest period q that no neighbouring word extends.  Every run
consists of copies of a Lyndon word, and one of them is the longest Lyndon word at its place, in the
order of the words or in the reverse order.  The first phase of Baier's suffix sorter groups places
by that word without sorting suffixes, so its groups give the length at every place directly.
Common extensions to both sides then turn each length into a run.

Runs count from ``COPIES`` copies and ``LEAST`` words on.  Each three words of such a run occur three
times in the text at least, so only stretches where that holds are grouped.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame

from riskmart.llm.shingles import mixed
from riskmart.llm.texts import id_and_text, map_slices
from riskmart.llm.vocabulary import Numbers

COPIES, LEAST = 4, 6
#: Counters of three words; words that share one by chance are grouped in vain.
COUNTERS = 1 << 22


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word at each place.

    Groups are taken from the highest down.  When a group is taken, its word is complete at all its
    places and is appended to the word of the nearest place before that is still open; that place
    moves to a new group just above its old one, the higher the more copies it got.
    """
    n = len(codes)
    symbols = sorted(set(codes))
    number = {c: g for g, c in enumerate(symbols)}
    group, members = [number[c] for c in codes], [[] for _ in symbols]
    for place, g in enumerate(group):
        members[g].append(place)
    lower, higher = list(range(-1, len(symbols) - 1)), list(range(1, len(symbols) + 1))
    higher[-1:] = [-1]
    size, before, after = [1] * n, list(range(-1, n)), list(range(1, n + 2))
    taken = len(symbols) - 1
    while taken >= 0:
        copies: dict[int, int] = {}
        length = 0
        for place in members[taken]:
            if group[place] == taken:
                length = size[place]
                open_place, following = before[place], after[place]
                before[following], after[open_place] = open_place, following
                if open_place >= 0:
                    copies[open_place] = copies.get(open_place, 0) + 1
        for k in sorted(set(copies.values()), reverse=True):
            moved: dict[int, int] = {}
            for place, count in copies.items():
                if count == k:
                    old = group[place]
                    new = moved.get(old)
                    if new is None:
                        moved[old] = new = len(members)
                        members.append([])
                        above = higher[old]
                        lower.append(old)
                        higher.append(above)
                        higher[old] = lower[above] = new
                    members[new].append(place)
                    group[place] = new
                    size[place] += k * length
        taken = lower[taken]
    return size


def common_extensions(codes: np.ndarray, longest: int):
    """A function that tells how far two places agree, forwards or backwards.

    Strings of 1, 2, 4, ... words are numbered, equal ones alike.
    """
    names = [np.unique(codes, return_inverse=True)[1]]
    while 2 << (len(names) - 1) <= longest:
        last, width = names[-1], 1 << (len(names) - 1)
        names.append(np.unique(last[:-width] * len(codes) + last[width:], return_inverse=True)[1])

    def agree(a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        for k in reversed(range(len(names))):
            width, own = 1 << k, names[k]
            x, y = (a - found - width, b - found - width) if back else (a + found, b + found)
            fits = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(own))
            found[fits] += width * (own[x[fits]] == own[y[fits]])
        return found

    return agree


def runs_of(codes: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run, by start and period; no stretch is longer than ``longest``."""
    agree, found = common_extensions(codes, longest), []
    for order in (codes, codes.max() - codes):
        period = np.array(lyndon_lengths(order.tolist()))
        at = np.flatnonzero(np.arange(len(codes)) + period < len(codes))
        at = at[codes[at] == codes[at + period[at]]]
        period = period[at]
        behind, ahead = agree(at, at + period, True), agree(at, at + period, False)
        found.append(np.stack([at - behind, behind + period + ahead, period], axis=1))
    runs = np.unique(np.concatenate(found), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST, COPIES * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def stretches(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one places of the stretches that can hold a run; ``text`` numbers the texts."""
    if len(codes) < LEAST:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    c = codes.astype(np.uint64)
    triple = mixed(c[:-2] + np.uint64(0x9E3779B97F4A7C15) * mixed(c[1:-1] + np.uint64(0x9E3779B97F4A7C15) * mixed(c[2:] + (text[2:].astype(np.uint64) << np.uint64(32)))))
    counter = (triple & np.uint64(COUNTERS - 1)).astype(np.int64)
    often = (np.bincount(counter, minlength=COUNTERS)[counter] >= COPIES - 1) & (text[2:] == text[:-2])
    # Where the next text begins, two places are out, so no stretch holds words of two texts.
    edge = np.flatnonzero(np.diff(np.r_[False, often, False]))
    start, end = edge[::2], edge[1::2] + 2
    keep = end - start >= LEAST
    return start[keep], end[keep]


def find_runs(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Start, length and period of the runs in texts that follow each other."""
    start, end = stretches(codes, text)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    # The stretches are joined, each followed by a symbol of its own.
    size = end - start + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) + np.repeat(start - first, size)
    joined = codes[np.minimum(place, len(codes) - 1)] + len(size)
    joined[first + size - 1] = np.arange(len(size))
    runs = runs_of(joined, int(size.max()))
    runs[:, 0] = place[runs[:, 0]]
    return runs


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs, strongest and collapsed of every row.

    ``runs`` lists start (word number from 0), length and period by start and period; ``strongest``
    is the run with the most copies (ties: the first, then the shorter period), null without runs.
    ``collapsed`` holds the words outside of runs and the first period of each, joined by blanks; a
    word goes if any run repeats it.  A null, empty or blank text has no words and no runs.  Rows are
    judged one by one, so repeated rows give repeated results and an empty table an empty one.
    """

    def start():
        def work(part):
            numbers = Numbers()
            # Bytes are split at blanks, tabs and line ends only, not at wide spaces.
            words = [t.encode().split() for t in part.column("text").to_pylist()]
            sizes = np.array([len(w) for w in words])
            first = np.cumsum(sizes) - sizes
            codes = np.fromiter(map(numbers.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
            runs = find_runs(codes, np.repeat(np.arange(len(sizes)), sizes))
            owner = np.searchsorted(first, runs[:, 0], "right") - 1
            out = {"doc_id": part.column("doc_id"), "runs": [[] for _ in words], "strongest": [None] * len(words), "collapsed": []}
            for i, run in zip(owner.tolist(), (runs - np.stack([first[owner], 0 * owner, 0 * owner], axis=1)).tolist(), strict=True):
                out["runs"][i].append(dict(zip(("start", "length", "period"), run, strict=True)))
            for i, (own, found) in enumerate(zip(words, out["runs"], strict=True)):
                if found:
                    out["strongest"][i] = max(found, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]))
                    keep = np.ones(len(own), bool)
                    for r in found:
                        keep[r["start"] + r["period"]:r["start"] + r["length"]] = False
                    own = [own[k] for k in np.flatnonzero(keep).tolist()]
                out["collapsed"].append(b" ".join(own))
            return out

        return work

    run = "struct<start: long, length: long, period: long>"
    return map_slices(id_and_text(docs), f"doc_id long, runs array<{run}>, strongest {run}, collapsed string", start)
