from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.llm.manifest import FAN, address, check_documents, tree_size


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain(rows, found):
    """The same trees as nested lists; ``rows`` are whole documents, ``found`` their texts found later."""
    leaf = lambda row: digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    trees = defaultdict(list)
    for (i, text, lang, source, n), now in zip(rows, found):
        trees[source].append((i, leaf((i, source, lang, n, text)), leaf((i, source, lang, n, now))))

    def levels(nodes):
        out = [nodes]
        while len(out[-1]) > 1:
            out.append([digest(*out[-1][k:k + FAN]) for k in range(0, len(out[-1]), FAN)])
        return out

    def way(tree, i):
        for level in tree[:-1]:
            start = i // FAN * FAN
            yield level[start:i], level[i + 1:start + FAN]
            i //= FAN

    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = [levels([x[1] for x in sorted(trees[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))]) for s in order]
    top, out = levels([t[-1][0] for t in built]), []
    for k, s in enumerate(order):
        for i, (doc_id, own, now) in enumerate(sorted(trees[s], key=lambda x: (x[0] is not None, x[0] or 0, x[1]))):
            ways = [*way(built[k], i), *way(top, k)]
            for before, after in ways:
                now = digest(*before, now, *after)
            out.append((doc_id, own, built[k][-1][0], top[-1][0], digest(*(x for a, b in ways for x in a + b)), now, now == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("height", [1, 3])
def test_matches_nested_lists(spark, documents, odd_texts, height):
    """Low blocks make several layers of few rows."""
    rows = odd_texts + [(i, f"Text {i}") for i in range(100, 900)] + [(100, "Text 100"), (100, "Other"), (None, None), (None, "A")]
    source = F.when(F.col("doc_id") < 700, "hot").when(F.col("doc_id") < 717, "Ž").when(F.col("doc_id") == 717, "alone").when(F.col("doc_id") < 750, "z").when(F.col("doc_id") < 770, F.col("doc_id").cast("string"))
    docs = documents(rows).withColumn("source", source).withColumn("tree", F.lit("clash"))
    docs = docs.withColumn("later", F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    given = docs.collect()
    want = plain([tuple(r)[:5] for r in given], [r.later for r in given])
    got = sorted(map(tuple, check_documents(docs, "later", height).collect()), key=str)
    assert got == want
    assert 100 < sum(not w[-1] for w in want) < 200


def test_one_row_and_none(documents):
    row = check_documents(documents([(7, "a")])).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified and row.proof_sha256 == digest()
    assert check_documents(documents([])).count() == 0


def test_every_node_has_its_own_address():
    for levels in range(1, 5):
        places = np.concatenate([address(levels, d, np.arange(FAN**d)) for d in range(levels)])
        assert sorted(places.tolist()) == list(range(tree_size(levels)))
    # The lowest two levels of a tree of four lie together: a parent, then its sixteen leaves.
    assert address(4, 3, np.arange(FAN)).tolist() == list(range(int(address(4, 2, np.array([0]))[0]) + 1, tree_size(2) + 1 + FAN))
