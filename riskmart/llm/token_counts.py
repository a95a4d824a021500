"""Token counts under a BPE vocabulary with word ends, by merging many words side by side.

All new words of a slice lie in one ragged array of symbols.  Each step finds every word's
lowest-ranked pair of neighbours and merges it in all words at once, until no word has a pair
in the merge table; the symbols left are the tokens.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from riskmart.llm.texts import id_and_text, map_slices
from riskmart.llm.vocabulary import Memo

#: What Python's str.split() takes for white space and the tokenizer doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"
NONE = np.int64(1 << 40)


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


class WordCounter:
    """Counts the tokens of words: runs without white space.

    ``spec`` is the text of a tokenizer file whose model is BPE with an end-of-word suffix,
    after NFC, lower-casing and a split by one pattern.
    """

    def __init__(self, spec: str):
        read = json.loads(spec)
        model = read["model"]
        self.special = sorted((t["content"] for t in read["added_tokens"]), key=len, reverse=True)
        self.pattern = regex.compile(next(p["pattern"]["Regex"] for p in read["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        suffix = model["end_of_word_suffix"]
        vocab = model["vocab"]
        letters = byte_letters()
        self.inner = np.array([vocab.get(c, -1) for c in letters], np.int64)
        self.last = np.array([vocab.get(c + suffix, -1) for c in letters], np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.width = np.int64(max(vocab.values()) + 1)
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made

    def pieces(self, word: str) -> list[bytes]:
        """The parts of a word that the tokenizer's pattern finds, after its normalisation."""
        # The tokenizer lower-cases letter by letter, without the final form of sigma.
        return [x.encode() for x in self.pattern.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower())]

    def merged(self, pieces: list[bytes]) -> np.ndarray:
        """The number of symbols that are left of each piece."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        symbols, owner = self.inner[raw], np.repeat(np.arange(len(pieces)), sizes)
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        known = symbols >= 0  # bytes outside the vocabulary make no token
        symbols, owner = symbols[known], owner[known]
        done = np.zeros(len(pieces), np.int64)
        while len(symbols):
            rank = np.full(len(symbols), NONE)
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            hit = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank[:-1][hit] = self.ranks[at[hit]]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(owner)])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            take = (rank == lowest) & (rank < NONE)
            # In a run such as "aaa" the pairs overlap; every other one merges, from the left.
            close = np.flatnonzero(take)
            if len(close):
                run = np.r_[True, np.diff(close) != 1]
                first = close[np.maximum.accumulate(np.where(run, np.arange(len(close)), 0))]
                take[close[(close - first) % 2 == 1]] = False
            symbols[take] = self.made[rank[take]]
            left = np.ones(len(symbols), bool)
            left[1:][take[:-1]] = False
            over = lowest == NONE
            done += np.bincount(owner[over], minlength=len(pieces))
            symbols, owner = symbols[left & ~over], owner[left & ~over]
        return done

    def counts(self, words: list[str]) -> list[int]:
        parts = [self.pieces(w) for w in words]
        numbers: dict[bytes, int] = {}
        for own in parts:
            for x in own:
                numbers.setdefault(x, len(numbers))
        if not numbers:
            return [0] * len(words)
        each = self.merged(list(numbers)).tolist()
        return [sum(each[numbers[x]] for x in own) for own in parts]


@lru_cache(maxsize=2)
def _counter(spec: str) -> tuple[WordCounter, Memo]:
    counter = WordCounter(spec)
    return counter, Memo(counter.counts)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    A null or empty text has no tokens.  Strings of special tokens inside a text count as one
    token each, as the tokenizer's own library takes them.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        counter, memo = _counter(spec.value)
        special = regex.compile("|".join(map(regex.escape, counter.special)) or "(?!)")

        def work(part):
            memo.start()
            texts, found = part.column("text").to_pylist(), []
            for text in texts:
                extra = 0
                if any(x in text for x in counter.special):
                    text, extra = special.subn(" ", text)
                words = regex.split(r"\p{White_Space}+", text) if any(x in text for x in SEPARATORS) else text.split()
                found.append((extra, np.fromiter(map(memo.numbers.__getitem__, words), np.int64, len(words))))
            each = np.array(memo.settle(), np.int64)
            counts = [extra + int(each[at].sum()) if len(at) else extra for extra, at in found]
            return {"doc_id": part.column("doc_id"), "n_bytes": [len(x.encode()) for x in texts], "n_tokens": counts, "over_limit": [n > limit for n in counts]}

        return work

    return map_slices(id_and_text(docs), "doc_id long, n_bytes long, n_tokens long, over_limit boolean", start)
