import random
import re
from fractions import Fraction

import numpy as np

from riskmart.llm.periodic_runs import COPIES, LEAST, lyndon_lengths, periodic_runs


def plain(text):
    """All runs by trying every period at every place."""
    words, out = re.findall(r"[^\x20\x09-\x0D]+", text or ""), []
    for q in range(1, len(words) // COPIES + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(LEAST, COPIES * q) and not any((words * 2)[i:i + q] == words[i:i + d] * (q // d) for d in range(1, q) if q % d == 0):
                out.append((i, j + q - i, q))
            i = j + 1
    out.sort(key=lambda r: (r[0], r[2]))
    keep = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in out)]
    return out, max(out, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None), " ".join(keep)


def test_lyndon_lengths_end_at_the_next_smaller_suffix():
    draw = random.Random(3)
    for n in [1, 2, 3, 200, *range(4, 40)]:
        for kinds in (1, 2, 3, 9):
            codes = [draw.randrange(kinds) for _ in range(n)]
            want = [next((j for j in range(i + 1, n) if codes[j:] < codes[i:]), n) - i for i in range(n)]
            assert lyndon_lengths(codes) == want


def test_matches_trying_every_period(documents, odd_texts):
    draw = random.Random(5)
    rows = list(odd_texts) + [(20, "a a a a a"), (21, "a a a a a a"), (22, "a b " * 4), (23, "a b a b a b a"), (24, "A a " * 9), (None, "x " * 7), (None, None)]
    for i in range(100, 220):
        words = []
        for _ in range(draw.randint(1, 5)):
            words += [draw.choice("abc") for _ in range(draw.randint(0, 12))]
            root = [draw.choice("abcdef") for _ in range(draw.randint(1, 9))]
            words += (root * 9)[:draw.randint(0, 8 * len(root))]
        rows.append((i, draw.choice([" ", "\n", " \t"]).join(words)))
    rows += rows[-3:]
    got = [(r.doc_id, ([tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed)) for r in periodic_runs(documents(rows)).collect()]
    want = [(i, plain(t)) for i, t in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert np.mean([bool(w[1][0]) for w in want]) > 0.5


def test_empty_table_gives_no_rows(documents):
    assert periodic_runs(documents([])).count() == 0
