"""Toxicity scores from a small recurrent network over words and their characters.

Each word enters as evidence learned from labelled documents: how much likelier it, and the
letter trigrams in it, are in toxic ones.  A gated recurrent network reads every window of words
in both directions, attention pools its states, and the worst window decides the document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.texts import id_and_text, map_slices
from riskmart.llm.vocabulary import Memo

WINDOW, STEP = 64, 32
UNITS, INPUTS = 8, 4
BINS = 1 << 15
#: A word says nothing until this many labelled documents hold it.
LEAST_DOCS = 3
#: Windows in one training step, and the passes over all of them.
BATCH, PASSES = 256, 12
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 6000
EDGES = ".,;:!?\"'()[]{}*#$%-_"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def words_of(text: str) -> list[str]:
    return text.lower().split()


def trigram_bins(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bins of all words' letter trigrams, ends marked, and where each word's begin."""
    codes = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    mixed = codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)
    ends = np.cumsum(sizes + 2)
    keep = np.ones(len(codes), bool)
    keep[ends - 1] = keep[ends - 2] = False
    return ((mixed >> np.uint64(9)) % np.uint64(BINS)).astype(np.int64)[keep[:-2]], np.cumsum(sizes) - sizes


class Direction:
    """A gated recurrent layer; time runs along the first axis."""

    def __init__(self, draw: np.random.Generator):
        self.w = draw.normal(0, 0.4, (INPUTS, 3 * UNITS)).astype(np.float32)
        self.u = draw.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32)
        self.b = np.zeros(3 * UNITS, np.float32)

    def forward(self, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step; steps that aren't ``real`` leave the state as it is."""
        state = np.zeros((x.shape[1], UNITS), np.float32)
        out = np.empty((len(x), x.shape[1], UNITS), np.float32)
        for t in range(len(x)):
            into, back = x[t] @ self.w + self.b, state @ self.u
            gates = sigmoid(into[:, :2 * UNITS] + back[:, :2 * UNITS])
            hold, reset = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(into[:, 2 * UNITS:] + reset * back[:, 2 * UNITS:])
            if keep is not None:
                keep.append((state, hold, reset, new, back[:, 2 * UNITS:]))
            state = np.where(real[t], new + hold * (state - new), state)
            out[t] = state
        return out

    def backward(self, x: np.ndarray, real: np.ndarray, keep: list, slope: np.ndarray) -> list[np.ndarray]:
        """Slopes of w, u and b from those of the states."""
        dw, du, db = np.zeros_like(self.w), np.zeros_like(self.u), np.zeros_like(self.b)
        carried = np.zeros_like(slope[0])
        for t in reversed(range(len(x))):
            state, hold, reset, new, back = keep[t]
            total = slope[t] + carried
            own = total * real[t]
            d_new = own * (1 - hold) * (1 - new * new)
            d_hold = own * (state - new) * hold * (1 - hold)
            d_reset = d_new * back * reset * (1 - reset)
            into = np.concatenate([d_hold, d_reset, d_new], axis=1)
            from_state = np.concatenate([d_hold, d_reset, d_new * reset], axis=1)
            dw += x[t].T @ into
            db += into.sum(axis=0)
            du += state.T @ from_state
            carried = total - own + own * hold + from_state @ self.u.T
        return [dw, du, db]


class Network:
    """Both directions, attention over their states, and one output."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.ahead, self.behind = Direction(draw), Direction(draw)
        self.look = draw.normal(0, 0.3, 2 * UNITS).astype(np.float32)
        self.out = draw.normal(0, 0.3, 2 * UNITS).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.ahead.w, self.ahead.u, self.ahead.b, self.behind.w, self.behind.u, self.behind.b, self.look, self.out, self.bias]

    def _pooled(self, x, real, keep=(None, None)):
        states = np.concatenate([self.ahead.forward(x, real, keep[0]), self.behind.forward(x[::-1], real[::-1], keep[1])[::-1]], axis=2)
        focus = np.where(real[:, :, 0], states @ self.look, -1e9)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        return states, focus, np.einsum("tb,tbh->bh", focus, states)

    def logits(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        return self._pooled(x, real)[2] @ self.out + self.bias

    def slopes(self, x: np.ndarray, real: np.ndarray, wrong) -> list[np.ndarray]:
        """Slopes of all weights; ``wrong`` gives the loss's slope at each logit."""
        keep: tuple[list, list] = ([], [])
        states, focus, pooled = self._pooled(x, real, keep)
        d = wrong(pooled @ self.out + self.bias).astype(np.float32)
        d_pooled = d[:, None] * self.out
        d_focus = np.einsum("tbh,bh->tb", states, d_pooled)
        d_score = focus * (d_focus - (focus * d_focus).sum(axis=0))
        d_states = focus[:, :, None] * d_pooled + d_score[:, :, None] * self.look
        return [
            *self.ahead.backward(x, real, keep[0], d_states[:, :, :UNITS]), *self.behind.backward(x[::-1], real[::-1], keep[1], d_states[::-1, :, UNITS:]),
            np.einsum("tb,tbh->h", d_score, states), pooled.T @ d, d.sum(keepdims=True),
        ]

    def train(self, x: np.ndarray, real: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Adam steps on the weighted log loss; both classes weigh the same."""
        draw, weights = np.random.default_rng(seed), self.weights()
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        weigh, step = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())), 0
        for _ in range(PASSES):
            order = draw.permutation(len(labels))
            for i in range(0, len(order), BATCH):
                own, step = order[i:i + BATCH], step + 1
                found = self.slopes(x[:, own], real[:, own], lambda z, own=own: (sigmoid(z) - labels[own]) * weigh[own] / len(own))
                for w, m, v, g in zip(weights, first, second, found, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def window_starts(n: int) -> range:
    """Overlapping windows that cover n words; an empty text has one window."""
    return range(0, max(1, n - STEP), STEP)


@dataclass
class ToxicityModel:
    words: dict[str, float]
    trigrams: np.ndarray
    network: Network
    #: Slope and offset that turn the worst window's logit into a document's.
    scale: tuple[float, float]

    def features(self, words: list[str]) -> list[np.ndarray]:
        """A row of ``INPUTS`` numbers for each word."""
        return list(word_features(words, np.array([self.words.get(w.strip(EDGES), 0.0) for w in words], np.float32), self.trigrams))

    def score(self, rows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of documents whose words' rows follow each other."""
        begin = np.cumsum(sizes) - sizes
        starts = [window_starts(n) for n in sizes.tolist()]
        counts = np.fromiter(map(len, starts), np.int64, len(starts))
        at = np.concatenate([np.fromiter(s, np.int64, len(s)) for s in starts])
        left = np.repeat(sizes, counts) - at
        at = at + np.repeat(begin, counts)
        padded = np.concatenate([rows, np.zeros((WINDOW, INPUTS), np.float32)])
        logits = np.empty(len(at), np.float32)
        for i in range(0, len(at), 2048):
            real = np.arange(WINDOW)[:, None] < np.maximum(left[i:i + 2048], 1)
            x = padded[at[i:i + 2048] + np.arange(WINDOW)[:, None]] * (np.arange(WINDOW)[:, None] < left[i:i + 2048])[:, :, None]
            logits[i:i + 2048] = self.network.logits(x, real[:, :, None])
        worst = np.maximum.reduceat(logits, np.cumsum(counts) - counts)
        return sigmoid(self.scale[0] * worst.astype(float) + self.scale[1])


def word_features(words: list[str], evidence: np.ndarray, trigrams: np.ndarray) -> np.ndarray:
    out = np.zeros((len(words), INPUTS), np.float32)
    if words:
        bins, start = trigram_bins(words)
        own = trigrams[bins]
        sizes = np.diff(np.r_[start, len(bins)])
        out[:, 0], out[:, 1] = evidence, np.maximum(evidence - 1, 0)
        out[:, 2], out[:, 3] = np.add.reduceat(own, start) / sizes, np.maximum.reduceat(own, start)
    return out


def _log_odds(toxic, clean, n_toxic: int, n_clean: int):
    return np.log((toxic + 0.3) / (n_toxic + 0.6)) - np.log((clean + 0.3) / (n_clean + 0.6))


def fit_toxicity(texts: list[str], labels: list[int]) -> ToxicityModel | None:
    """Fit on labelled texts; None unless there are both toxic and other ones.

    A training document's own label never counts as evidence for its words.
    """
    y = np.array(labels, np.int64)
    n = (int((y == 0).sum()), int((y == 1).sum()))
    if not min(n):
        return None
    docs = [words_of(t) for t in texts]
    seen: dict[str, list[int]] = {}
    pieces = np.zeros((2, BINS))
    for own, label in zip(docs, labels, strict=True):
        for w in {w.strip(EDGES) for w in own}:
            seen.setdefault(w, [0, 0])[label] += 1
        if own:
            pieces[label, np.unique(trigram_bins(own)[0])] += 1
    trigrams = _log_odds(pieces[1], pieces[0], n[1], n[0]) * (pieces.sum(axis=0) >= 5 * LEAST_DOCS)
    trigrams = trigrams.astype(np.float32)
    evidence = {w: float(_log_odds(c[1], c[0], n[1], n[0])) for w, c in seen.items() if sum(c) >= LEAST_DOCS and w}

    rows = []
    for own, label in zip(docs, labels, strict=True):
        counts = np.array([seen[w.strip(EDGES)] for w in own] or np.zeros((0, 2)), float)
        counts[:, label] -= 1
        known = np.where(counts.sum(axis=1) >= LEAST_DOCS - 1, _log_odds(counts[:, 1], counts[:, 0], n[1] - label, n[0] - 1 + label), 0)
        rows.append(word_features(own, known, trigrams))
    # The window with the most evidence stands for a document, in clean ones too.
    x, real = np.zeros((WINDOW, len(rows), INPUTS), np.float32), np.zeros((WINDOW, len(rows), 1), bool)
    real[0] = True
    for i, own in enumerate(rows):
        best = max(window_starts(len(own)), key=lambda s: own[s:s + WINDOW, 1].sum())
        part = own[best:best + WINDOW]
        x[:len(part), i], real[:len(part), i] = part, True
    network = Network()
    chosen = np.r_[np.flatnonzero(y == 1), np.flatnonzero(y == 0)[:max(400, 3 * n[1])]]
    network.train(x[:, chosen], real[:, chosen], y[chosen])

    model = ToxicityModel(evidence, trigrams, network, (1.0, 0.0))
    worst = model.score(np.concatenate(rows), np.array([len(r) for r in rows]))
    z = np.clip(np.log(worst / (1 - worst + 1e-12) + 1e-12), -20, 20)
    a, b = 1.0, 0.0
    for _ in range(25):  # Newton steps of a logistic fit, lightly damped
        p = sigmoid(a * z + b)
        g, h = np.array([((p - y) * z).sum() + 0.1 * (a - 1), (p - y).sum()]), p * (1 - p) + 1e-6
        a, b = np.array([a, b]) - np.clip(np.linalg.solve(np.array([[(h * z * z).sum() + 0.1, (h * z).sum()], [(h * z).sum(), h.sum()]]), g), -1, 1)
    model.scale = (float(a), float(b))
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> tuple[list[str], list[int]]:
    """Texts and labels of up to ``most`` labelled documents, chosen by a hash of their ids."""
    some = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    some = some.join(docs.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").orderBy("doc_id").collect()
    return [r.text or "" for r in rows], [r.toxic for r in rows]


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from 0.5 on) of every row.

    A null or empty text scores as a text without any evidence; without a model all score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        own = shared.value
        memo = Memo(own.features) if own else None

        def work(part):
            if own is None:
                scores = np.zeros(part.num_rows)
            else:
                memo.start()
                found = [np.fromiter(map(memo.numbers.__getitem__, words), np.int64) for words in map(words_of, part.column("text").to_pylist())]
                table = np.array(memo.settle(), np.float32).reshape(-1, INPUTS)
                scores = own.score(table[np.concatenate(found)], np.array([len(f) for f in found]))
            return {"doc_id": part.column("doc_id"), "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return work

    return map_slices(id_and_text(docs), "doc_id long, score double, predicted int", start)
