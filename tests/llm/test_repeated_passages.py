import random

from riskmart.llm.repeated_passages import LENGTH, drop_repeated_passages


def plain(rows):
    """The same removal with a dictionary of all passages."""
    raw = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, t in raw:
        for p in range(len(t) - LENGTH + 1 if i is not None else 0):
            first[t[p:p + LENGTH]] = min(i, first.get(t[p:p + LENGTH], i))
    out = []
    for i, t in raw:
        gone = bytearray(len(t))
        for p in range(len(t) - LENGTH + 1 if i is not None else 0):
            if first[t[p:p + LENGTH]] < i:
                gone[p:p + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out.append((i, len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def test_matches_a_dictionary_of_all_passages(documents, odd_texts):
    r = random.Random(2)
    draw = lambda n: "".join(r.choice("abcdefgh é\n") for _ in range(n))
    shared = [draw(n) for n in (49, 50, 51, 60, 80, 200, 700)]
    rows = list(odd_texts) + [(19, "x" * 300), (20, "word " * 100), (None, shared[5]), (None, None)]
    for i in range(100, 190):
        parts = [draw(r.randint(0, 60))]
        for _ in range(r.randint(0, 4)):
            s = r.choice(shared)
            a = r.randint(0, len(s) // 3)
            s = s[a:len(s) - r.randint(0, len(s) // 3)] if r.random() < 0.6 else s
            if r.random() < 0.3:
                k = r.randrange(len(s))
                s = s[:k] + "#" + s[k + 1:]
            parts += [s, draw(r.randint(0, 30))]
        rows.append((i, "".join(parts)))
    rows += [(150, shared[6]), (150, shared[6]), (90, shared[4])]
    got = [(x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.kept)) for x in drop_repeated_passages(documents(rows)).collect()]
    want = plain(rows)
    assert sorted(got, key=str) == want
    assert sum(w[2] > 0 for w in want) > 50


def test_empty_table_gives_no_rows(documents):
    assert drop_repeated_passages(documents([])).count() == 0
