"""Benchmark passages inside training documents, found by spaced seeds.

A seed hashes the words at some places of a window and ignores the others, so a changed word
there does not matter.  Seeds of the benchmark are joined with those of all documents; around a
hit, text and item are laid side by side and compared word by word.  Everything is DataFrame
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of a window that count.  Whichever quarter of 10 to 13 words is changed, one of the masks
#: fits between the changes.
MASKS = ("111011", "110111", "1100001011", "110100011")
#: Items of fewer words are also looked up as a whole.
SHORT = 10
#: A passage is a leak if of this many words in a row (or of the whole item, if shorter) ...
WINDOW = 13
#: ... this part is equal, place by place.
EQUAL = 0.75
#: Benchmark seeds that are sent to every task, about 40 MB; more than that are joined by a shuffle.
MOST_SENT = 1_000_000


def _words(text: str) -> Column:
    """Hashes of the words: runs of letters and digits, lower-cased."""
    return F.transform(F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, *ids: str, lengths: tuple[int, ...] = ()) -> DataFrame:
    """A row for each window of each mask: the seed and the window's place, from 0.

    Runs of so many words as ``lengths`` tells give seeds of whole short items.
    """
    at, size = F.col("at"), F.size("words")
    hashed = [F.when(at + len(mask) <= size, F.xxhash64(F.lit(k), *(F.get("words", at + j) for j, on in enumerate(mask) if on == "1"))) for k, mask in enumerate(MASKS)]
    hashed += [F.when(at + n <= size, F.xxhash64(F.lit(n), F.slice("words", at + 1, n))) for n in lengths]
    places = df.select(*ids, "words", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)))).alias("at"))
    return places.select(*ids, "at", F.explode(F.array(*hashed)).alias("seed")).where("seed is not null")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, n_equal and n_words for every document that holds a passage of an item.

    ``n_equal`` is the most equal words found in ``WINDOW`` words in a row, ``n_words`` the
    item's length.  Items of fewer than ``SHORT`` words are found wherever they stand word for word,
    and some of their changed copies too.  Rows without an id or a text give no leak.  Rows that share a ``doc_id`` count as one document.
    """
    items = benchmark.select("item_id", _words("text").alias("words")).where("item_id is not null").distinct()
    short = items.where(F.size("words").between(1, SHORT - 1))
    lengths = tuple(sorted(r.n for r in short.select(F.size("words").alias("n")).distinct().collect()))
    whole = short.select("item_id", F.lit(0).alias("item_at"), F.xxhash64(F.size("words"), "words").alias("seed"), F.lit(True).alias("whole"))
    known = _seeds(items, "item_id").select("item_id", F.col("at").alias("item_at"), "seed", F.lit(False).alias("whole")).union(whole).distinct()
    if known.count() <= MOST_SENT:
        known = F.broadcast(known)
    texts = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    # Of the places where a document holds a whole short item, the first is enough.
    shift = F.col("at") - F.col("item_at")
    hits = (
        _seeds(texts.select("doc_id", _words("text").alias("words")), "doc_id", lengths=lengths).join(known, "seed")
        .groupBy("doc_id", "item_id", F.when(~F.col("whole"), shift).alias("_place")).agg(F.min(shift).alias("shift"))
    )
    per_doc = hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "shift")).alias("hits"))
    # Only documents with a hit are split into words again; the hits are hashed, not the texts sorted.
    met = texts.join(per_doc.hint("shuffle_hash"), "doc_id").select("doc_id", _words("text").alias("words"), "hits")
    near = met.select("doc_id", "words", F.explode("hits").alias("hit")).select("doc_id", "hit.*", F.col("words").alias("doc_words"))
    # Of each text, only the stretch beside the item goes on.
    sizes = items.select("item_id", F.col("words").alias("item_words"))
    beside = near.join(sizes, "item_id").select(
        "doc_id", "item_id", F.size("item_words").alias("n_words"),
        F.transform("item_words", lambda w, i: F.when((i + F.col("shift") >= 0) & (F.get("doc_words", i + F.col("shift")) == w), 1).otherwise(0)).alias("equal"),
    )
    width = F.least(F.col("n_words"), F.lit(WINDOW))
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.col("n_words") - width + 1), lambda s: F.aggregate(F.slice("equal", s, width), F.lit(0), lambda a, x: a + x)))
    found = beside.withColumn("n_equal", best).where(F.col("n_equal") >= width * EQUAL)
    return found.groupBy("doc_id", "item_id").agg(F.max("n_equal").alias("n_equal"), F.max("n_words").alias("n_words"))
