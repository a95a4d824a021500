"""Text quality from a linear-chain conditional random field over the lines of a document.

Each line is good or bad; the field weighs what a line and its neighbours look like and how labels
follow each other.  Only whole documents carry labels, so it is fitted on the chance that all lines
of a document are good.  Forward and backward sums are running products of 2 x 2 matrices, taken
for all documents of a slice at once in as many steps as the longest one's line count has bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.llm.texts import id_and_text, map_slices

#: Labelled documents and characters of theirs that the field is fitted on, at most.
SAMPLE, SAMPLE_CHARS = 6000, 48_000_000
#: From this score on a document counts as good.
GOOD = 0.3
STEPS, RATE = 250, 0.1
#: Penalties on weights of a line's own looks, and on those of its neighbours and of labels that
#: follow each other: what a line shows by itself must not make the lines beside it bad too.
SHRINK, SHRINK_NEAR = 1e-4, 3e-3
#: Numbers that describe a line alone.
LOOKS = 8
UPPER, DIGIT, SYMBOL = 1, 2, 3
PLAIN_MARKS = ".,;:'\"-?()"
#: The kind of each character up to the end of Cyrillic; later ones count as small letters.
KINDS = np.array(
    [UPPER if c.isupper() else DIGIT if c.isdigit() else 0 if c.isalnum() or c.isspace() or c in PLAIN_MARKS else SYMBOL for c in map(chr, range(0x500))] + [0], np.uint8
)


@dataclass
class Lines:
    """The lines of several documents, one after another; blank ones only where a document has no other."""

    looks: np.ndarray
    #: Characters, number within the text, and place within the document's kept lines.
    length: np.ndarray
    number: np.ndarray
    place: np.ndarray
    #: Where each document's lines begin.
    begin: np.ndarray

    def last(self) -> np.ndarray:
        return np.r_[self.begin[1:], len(self.place)] - 1


def read_lines(texts: list[str]) -> Lines:
    lines, number, counts = [], [], []
    for text in texts:
        own = text.split("\n")
        kept = [i for i, line in enumerate(own) if line and not line.isspace()] or [0]
        lines += [own[i] for i in kept]
        number.append(kept)
        counts.append(len(kept))
    counts = np.array(counts, np.int64)
    begin = np.cumsum(counts) - counts
    length = np.fromiter(map(len, lines), np.int64, len(lines))

    codes = np.frombuffer("\n".join([*lines, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    kinds, start = KINDS[np.minimum(codes, len(KINDS) - 1)], np.cumsum(length + 1) - length - 1
    looks = np.zeros((len(lines), LOOKS), np.float32)
    for i, kind in enumerate((UPPER, DIGIT, SYMBOL)):
        looks[:, i] = np.add.reduceat(kinds == kind, start, dtype=np.int64) / np.maximum(length, 1)
    for i, line in enumerate(lines):
        words = line.split()
        n = max(len(words), 1)
        looks[i, 3:] = sum(map(eq, words, words[1:])) / n, 1 - len(set(words)) / n, np.log1p(n) / 5, min(len(line) / n / 20, 2), line.rstrip()[-1:] not in (".", "!", "?")
    return Lines(looks, length, np.fromiter(chain.from_iterable(number), np.int64, len(lines)), np.arange(len(lines)) - np.repeat(begin, counts), begin)


def inputs(lines: Lines) -> np.ndarray:
    """What the field sees of each line: its looks and those of the lines before and after it."""
    own = np.hstack([lines.looks, np.sqrt(lines.looks)])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    first = lines.place == 0
    before[first], after[lines.last()] = 0, 0
    return np.hstack([own, before, after, first[:, None], np.ones((len(own), 1))]).astype(np.float32)


def running_products(steps: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The product of each document's matrices up to each line, scaled to sum 1, and the scale's logarithm."""
    scale = steps.sum(axis=(1, 2))
    out, logs, reach = steps / scale[:, None, None], np.log(scale), 1
    while len(at := np.flatnonzero(place >= reach)):
        new = out[at - reach] @ out[at]
        scale = new.sum(axis=(1, 2))
        out[at], logs[at] = new / scale[:, None, None], logs[at - reach] + logs[at] + np.log(scale)
        reach *= 2
    return out, logs


@dataclass
class Field:
    """States are 0 (good) and 1 (bad); a document of good lines only has the score 0."""

    weights: np.ndarray
    #: Scores of a label after another; that of good after good stays 0.
    follow: np.ndarray

    def sums(self, x: np.ndarray, lines: Lines) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of both labels of each line, of each pair of labels that ends there, and the log of each document's sum."""
        look = np.exp(np.clip(x @ self.weights, -30, 30).astype(float))
        steps = np.exp(self.follow) * np.stack([np.ones_like(look), look], axis=1)[:, None, :]
        first, last = lines.place == 0, lines.last()
        steps[first] = np.stack([np.ones_like(look), look], axis=1)[first][:, None, :]
        ahead, logs = running_products(steps, lines.place)
        left = np.repeat(last, np.diff(np.r_[lines.begin, len(x)])) - np.arange(len(x))
        behind = running_products(steps[::-1].transpose(0, 2, 1), left[::-1])[0][::-1].sum(axis=1)
        after = np.ones((len(x), 2))
        after[:-1] = behind[1:]
        after[last] = 1
        single = ahead[:, 0] * after
        pairs = np.zeros_like(steps)
        pairs[1:] = ahead[:-1, 0, :, None] * steps[1:] * after[1:, None, :]
        pairs[first] = 0
        pairs /= np.maximum(pairs.sum(axis=(1, 2), keepdims=True), 1e-300)
        return single / single.sum(axis=1, keepdims=True), pairs, np.log(ahead[last, 0].sum(axis=1)) + logs[last]


def fit_field(x: np.ndarray, lines: Lines, good: np.ndarray) -> Field:
    """Adam steps on the log chance of each document's label: all lines good, or not all."""
    field = Field(np.zeros(x.shape[1], np.float32), np.zeros((2, 2)))
    shrink = np.full(x.shape[1], SHRINK, np.float32)
    shrink[2 * LOOKS:6 * LOOKS] = SHRINK_NEAR
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in (field.weights, field.follow)]
    for step in range(1, STEPS + 1):
        single, pairs, total = field.sums(x, lines)
        clean = np.exp(-total)
        pull = np.where(good, 1.0, -np.minimum(clean / np.maximum(1 - clean, 1e-9), 30)) / len(good)
        each = np.repeat(pull, np.diff(np.r_[lines.begin, len(x)]))
        slopes = (each * single[:, 1]) @ x + shrink * field.weights, np.einsum("n,nij->ij", each, pairs) + SHRINK_NEAR * field.follow
        slopes[1][0, 0] = 0
        for w, (m, v), g in zip((field.weights, field.follow), moments, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return field


@dataclass
class QualityModel:
    field: Field
    #: Slope and offset that turn the log odds of a document's good share into those of its label.
    scale: tuple[float, float] = (1.0, 0.0)

    def read(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """The chance that each line is bad, and the log odds of each document's good share by length."""
        bad = self.field.sums(inputs(lines), lines)[0][:, 1]
        weight = np.maximum(lines.length, 1)
        share = np.clip(np.add.reduceat(bad * weight, lines.begin) / np.add.reduceat(weight, lines.begin), 1e-6, 1 - 1e-6)
        return bad, np.log(1 - share) - np.log(share)

    def scores(self, odds: np.ndarray) -> np.ndarray:
        return 0.5 * np.tanh(0.5 * (self.scale[0] * odds + self.scale[1])) + 0.5


def fit_quality(texts: list[str], labels: list[int]) -> QualityModel | None:
    """Fit on documents labelled 1 (good) or 0; None unless there are both."""
    y = np.array(labels, float)
    if len(set(labels)) < 2:
        return None
    lines = read_lines(texts)
    model = QualityModel(fit_field(inputs(lines), lines, y == 1))
    odds = model.read(lines)[1]
    z, held = np.stack([odds, np.ones_like(odds)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a logistic fit, held near the field's own odds
        p = 0.5 * np.tanh(0.5 * (z @ held)) + 0.5
        slope = z.T @ (p - y) + 0.1 * (held - [1, 0])
        held -= np.clip(np.linalg.solve((z * (p * (1 - p) + 1e-6)[:, None]).T @ z + 0.1 * np.eye(2), slope), -1, 1)
    model.scale = (float(held[0]), float(held[1]))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE, most_chars: int = SAMPLE_CHARS) -> tuple[list[str], list[int]]:
    """Texts and quality labels of documents chosen by a hash of their ids.

    Takes up to ``most`` of them, and none after the one that reaches ``most_chars`` characters.
    """
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sized = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("size"))
    some = sized.join(known, "doc_id").withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(most)
    before = F.sum("size").over(Window.orderBy("turn", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    some = some.withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most_chars).select("doc_id", "quality")
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").collect()
    return [r.text or "" for r in rows], [r.quality for r in rows]


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id, score (0 to 1), predicted (1 from ``GOOD`` on) and bad_lines (their numbers from 0) of every row.

    A null text counts as empty, and an empty or blank one as a single blank line.  Repeated rows are
    scored each, other columns are not read, and without a model every score is 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value

        def work(part):
            scores, found = np.ones(part.num_rows), np.zeros(part.num_rows + 1, np.int32)
            numbers = np.zeros(0, np.int64)
            if own:
                lines = read_lines(part.column("text").to_pylist())
                bad, odds = own.read(lines)
                scores = own.scores(odds)
                found[1:] = np.cumsum(np.add.reduceat(bad > 0.5, lines.begin, dtype=np.int64))
                numbers = lines.number[bad > 0.5]
            bad_lines = pa.ListArray.from_arrays(pa.array(found), pa.array(numbers.astype(np.int32)))
            return {"doc_id": part.column("doc_id"), "score": scores, "predicted": (scores >= GOOD).astype(np.int32), "bad_lines": bad_lines}

        return work

    return map_slices(id_and_text(docs), "doc_id long, score double, predicted int, bad_lines array<int>", start)
