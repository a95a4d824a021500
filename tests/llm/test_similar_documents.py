import random

from riskmart.llm import similar_documents as operator
from riskmart.llm.shingles import shingle_set
from riskmart.llm.similar_documents import similar_documents


def plain(rows):
    """Components by comparing all pairs of texts."""
    sets = [(i, set(shingle_set(t).tolist())) for i, t in rows]
    label = {i: i for i, _ in rows}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((top(i), top(j)))
                label[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


def edited(r, words, share):
    return [f"e{r.randint(0, 9999)}" if r.random() < share else w for w in words]


def test_matches_all_pairs(documents, odd_texts):
    r = random.Random(8)
    rows = list(odd_texts)
    common = [f"c{i}" for i in range(60)]  # a passage that many texts share
    for family in range(60):
        n = r.choice([3, 5, 6, 7, 8, 9, 11, 14, 20, 33, 60, 130, 400])
        base = [f"w{r.randint(0, 50000)}" for _ in range(n)] + (common if family % 3 == 0 else [])
        for copy in range(r.randint(1, 12)):
            words = edited(r, base, r.choice([0, 0.01, 0.02, 0.04, 0.06]))
            words = words[: len(words) - r.randint(0, 1 + n // 6)] + [f"t{r.randint(0, 99)}"] * r.randint(0, 1 + n // 12)
            rows.append((100 + len(rows), " ".join(words)))
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_documents(documents(rows)).collect()}
    assert got == plain(rows)
    assert len({c for _, c in got.values()}) < len(rows) - 50


def test_repeated_ids_missing_ids_and_no_rows(documents):
    rows = [(1, "a b c d e f"), (1, "x y z"), (2, "X  y z"), (None, "a b c d e f"), (None, "only here")]
    got = sorted((tuple(r) for r in similar_documents(documents(rows)).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 1, 1), (2, 1, 1), (None, 2, 1), (None, 1, None)], key=str)
    assert similar_documents(documents([])).count() == 0


def test_documents_of_one_template_are_not_all_paired(spark, documents, monkeypatch):
    """Texts made up for the test: most of each is a form that all of them hold."""
    r = random.Random(5)
    form = [f"f{i}" for i in range(2000)]
    rows = []
    for i in range(150):
        own = [f"o{r.randint(0, 10**6)}" for _ in range(2000 * r.choice([25, 35, 50, 65]) // 100)]
        rows.append((i, " ".join(form + own)))
        if i % 10 == 0:
            rows.append((1000 + i, " ".join(form + edited(r, own, 0.01))))
    seen = []

    def counted(views, pairs_apart=operator.pairs_apart):
        pairs = pairs_apart(views)
        seen.append(pairs.count())
        return pairs

    monkeypatch.setattr(operator, "pairs_apart", counted)
    got = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_documents(documents(rows)).collect()}
    assert got == plain(rows)
    assert seen[0] < 2 * len(rows)
