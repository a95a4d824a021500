import numpy as np

from riskmart.llm.fingerprints import containment, distinct_shingles, fingerprint_edits, merge, read, resemblance, sketch
from riskmart.llm.shingles import shingle_set


def plain_set(text):
    """The text's five-word shingles as tuples."""
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_match_a_plain_set(odd_texts):
    for _, text in odd_texts:
        assert len(shingle_set(text)) == len(plain_set(text))
    assert np.array_equal(shingle_set("A  b\tC d e"), shingle_set("a b c D E"))


def test_estimates_and_merging():
    text = lambda a, b: " ".join(f"w{i}" for i in range(a, b))
    a, b = text(0, 3000), text(1000, 4000)
    true = len(plain_set(a) & plain_set(b)) / len(plain_set(a) | plain_set(b))
    assert abs(resemblance(sketch(a), sketch(b)) - true) < 0.12
    assert abs(containment(sketch(text(1000, 2000)), sketch(a)) - 1) < 0.25
    assert abs(distinct_shingles(sketch(a)) / 2996 - 1) < 0.25
    parts = [text(0, 1500), text(1496, 3000)]
    assert np.array_equal(merge(*map(sketch, parts)), sketch(a))


def test_next_document_and_edits(documents, odd_texts):
    rows = odd_texts + [(i, f"text {i} " * (i % 7)) for i in range(50, 140)] + [(None, "no id")]
    got = {r.doc_id: r for r in fingerprint_edits(documents(rows, 4)).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    assert len(got) == len(rows)
    for (i, t), (_, following) in zip(order, order[1:] + order[:1]):
        t, following = t or "", following or ""
        half = len(t) // 2
        assert got[i].n_chars == len(t) and got[i].edited == t[:len(t) - half] + following[:half]
        assert got[i].near_next == resemblance(sketch(t), sketch(following))
        assert np.array_equal(read(got[i].edited_fingerprint), sketch(got[i].edited))


def test_repeated_rows_one_row_and_none(documents):
    assert len(fingerprint_edits(documents([(1, "a b"), (1, "a b"), (1, "c")])).collect()) == 3
    assert [(r.edited, r.near_next) for r in fingerprint_edits(documents([(7, "abcd")])).collect()] == [("abab", 1.0)]
    assert fingerprint_edits(documents([])).count() == 0
