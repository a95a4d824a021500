"""Language identification by fitting a mixture of languages to each document.

Letter trigrams are counted for each language over all labelled texts.  A document is then taken
as a mixture: expectation-maximisation estimates the share of each language from the likelihoods
of the document's trigrams, and languages are left out as long as the penalised likelihood of the
smaller set is no worse.  The largest share names the document's language.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm.texts import carried, id_and_text, map_slices

BINS = 1 << 14
STEPS = 12
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def trigram_counts(text: str) -> np.ndarray | None:
    """How often each bin of letter trigrams occurs; None for a text without letters.

    Letters are lower-cased, and whatever stands between two words counts as one blank.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32)
    keep = letter | np.r_[True, letter[:-1]]
    codes = np.r_[32, codes[keep], 32].astype(np.uint64)
    mixed = (codes[:-2] * np.uint64(0x9E3779B1) + codes[1:-1] * np.uint64(0x85EBCA77) + codes[2:] * np.uint64(0xC2B2AE3D)) & np.uint64(0xFFFFFFFF)
    return np.bincount(((mixed * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)) >> np.uint64(18)).astype(np.int64), minlength=BINS)


def fit_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``labelled`` (text, lang) and the chance of each trigram bin in each.

    All rows with a text and a language count.  The result has one row of ``BINS`` numbers for
    each language, however large the table is.
    """

    def start():
        def work(part):
            sums: dict[str, np.ndarray] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist(), strict=True):
                if (counts := trigram_counts(text)) is not None:
                    sums[lang] = sums[lang] + counts if lang in sums else counts
            out = {"lang": [], "bin": [], "n": []}
            for lang, counts in sums.items():
                at = np.flatnonzero(counts)
                out["lang"] += [lang] * len(at)
                out["bin"] += at.tolist()
                out["n"] += counts[at].tolist()
            return out

        return work

    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    counted = map_slices(rows, "lang string, bin int, n long", start).groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    table = np.full((len(langs), BINS), 0.5)
    for i, lang in enumerate(langs):
        own = counted[counted["lang"] == lang]
        table[i, own["bin"]] += own["n"]
    return langs, table / table.sum(axis=1, keepdims=True) if langs else table


def shares(counts: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The share of each language in a text with these trigram counts."""
    at = np.flatnonzero(counts)
    n, p = counts[at].astype(float), chances[:, at]
    penalty = 0.5 * np.log(n.sum() + 1)

    def fitted(own: np.ndarray) -> tuple[np.ndarray, float]:
        share = np.full(len(own), 1 / len(own))
        for _ in range(STEPS if len(own) > 1 else 0):
            share = share * (p[own] @ (n / (share @ p[own]))) / n.sum()
        return share, float(n @ np.log(share @ p[own])) - penalty * len(own)

    own = np.arange(len(chances))
    share, value = fitted(own)
    while len(own) > 1:
        fewer = np.delete(own, share.argmin())
        next_share, next_value = fitted(fewer)
        if next_value < value:
            break
        own, share, value = fewer, next_share, next_value
    out = np.zeros(len(chances))
    out[own] = share
    return out


def identify_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], carry: str | None = None) -> DataFrame:
    """doc_id, lang_pred, score and languages (those in the text, largest share first) of every row.

    ``score`` is the share of ``lang_pred``.  A null text, one without letters, or a model
    without languages gives ``und``, score 0 and no languages; equal shares go by name.
    The column named by ``carry`` comes along unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    more = [carry] if carry else []

    def start():
        langs, chances = shared.value

        def work(part):
            out = {c: part.column(c) for c in ["doc_id", *more]} | {"lang_pred": [], "score": [], "languages": []}
            for text in part.column("text").to_pylist():
                counts = trigram_counts(text) if langs else None
                share = np.zeros(1) if counts is None else shares(counts, chances)
                order = [] if counts is None else [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                out["lang_pred"].append(langs[order[0]] if order else UNKNOWN)
                out["score"].append(min(1.0, float(share.max())))
                out["languages"].append([langs[i] for i in order])
            return out

        return work

    return map_slices(id_and_text(docs, *more), "doc_id long, lang_pred string, score double, languages array<string>" + carried(docs, carry), start)
