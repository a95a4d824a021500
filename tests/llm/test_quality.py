from itertools import product

import numpy as np

from riskmart.llm.quality import Field, fit_quality, inputs, labelled_sample, read_lines, score_quality
from riskmart.llm.queries import quality_from


def drawn_field(x, seed=3):
    draw = np.random.default_rng(seed)
    follow = draw.normal(size=(2, 2))
    follow[0, 0] = 0
    return Field(draw.normal(size=x.shape[1]).astype(np.float32), follow)


def test_sums_match_all_labellings():
    lines = read_lines(["One line.", "A b\n\nC D!!\n12 | 3\nthe the the", "", "x\ny y\nZ", "a\n" * 7])
    x = inputs(lines)
    field = drawn_field(x)
    single, pairs, total = field.sums(x, lines)
    for begin, last, sum_log in zip(lines.begin, lines.last(), total):
        own = x[begin:last + 1] @ field.weights
        score = lambda s: sum(own[i] * v for i, v in enumerate(s)) + sum(field.follow[a, b] for a, b in zip(s, s[1:]))
        chances = {s: np.exp(score(s)) for s in product((0, 1), repeat=len(own))}
        whole = sum(chances.values())
        assert np.isclose(np.log(whole), sum_log)
        for i in range(len(own)):
            assert np.isclose(single[begin + i, 1], sum(c for s, c in chances.items() if s[i]) / whole)
            if i:
                assert np.isclose(pairs[begin + i, 0, 1], sum(c for s, c in chances.items() if s[i - 1:i + 1] == (0, 1)) / whole)


def made_up(draw, bad, lines=6):
    """Made-up lines of words; a bad text has one line in capitals and marks."""
    own = [" ".join(f"word{draw.integers(99)}" for _ in range(9)) + "." for _ in range(lines)]
    if bad:
        own[lines // 2] = own[lines // 2].upper().replace(" ", "!! ")
    return "\n".join(own)


def test_finds_the_bad_lines(documents, odd_texts):
    draw = np.random.default_rng(5)
    labels = [int(i % 3 > 0) for i in range(300)]
    model = fit_quality([made_up(draw, not y) for y in labels], labels)
    rows = odd_texts + [(100, made_up(draw, False)), (101, made_up(draw, True)), (101, made_up(draw, True)), (102, made_up(draw, False, 3000)), (None, None)]
    got = score_quality(documents(rows).selectExpr("*", "1 as score", "2 as predicted"), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)
    assert sorted((r.doc_id, r.predicted, r.bad_lines) for r in got if (r.doc_id or 0) > 99) == [(100, 1, []), (101, 0, [3]), (101, 0, [3]), (102, 1, [])]


def test_without_labels_or_rows(spark, documents):
    assert fit_quality(["a"], [1]) is None and fit_quality([], []) is None
    assert [tuple(r) for r in score_quality(documents([(1, "a")]), None).collect()] == [(1, 1.0, 1, [])]
    assert score_quality(documents([]), None).count() == 0


def test_sample_stops_at_its_limits(spark, documents):
    docs = documents([(i, "x" * 10) for i in range(50)] + [(3, "x" * 10), (None, "a"), (60, None)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(4, 0), (None, 1), (60, 1), (70, 1)], "doc_id long, quality int")
    assert len(labelled_sample(docs, labels)[0]) == 51
    assert len(labelled_sample(docs, labels, most=20)[0]) == 20
    assert 10 <= len(labelled_sample(docs, labels, most_chars=100)[0]) <= 11


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").collect()}
    held = [r for r in quality_from(spark, folder).collect() if r.held_out and r.doc_id in truth]
    good, bad = ([r.score for r in held if truth[r.doc_id] == k] for k in (1, 0))
    auc = np.mean([[(g > b) + 0.5 * (b == g) for b in bad] for g in good])
    right = np.mean([r.predicted == truth[r.doc_id] for r in held])
    print("AUC", auc, "accuracy", right, len(good), len(bad))
    assert auc > 0.97 and right > 0.97
