import numpy as np

from riskmart.llm.queries import toxicity_from
from riskmart.llm.toxicity import INPUTS, Network, fit_toxicity, score_toxicity


def test_slopes_match_small_steps():
    draw = np.random.default_rng(1)
    x, real = draw.normal(size=(6, 3, INPUTS)), np.ones((6, 3, 1), bool)
    real[4:, 1] = False
    net = Network(2)
    found = net.slopes(x, real, lambda z: np.ones_like(z))
    for w, g in zip(net.weights(), found):
        flat = w.reshape(-1)
        i = len(flat) // 2
        held = flat[i]
        flat[i] = held + 1e-2
        up = net.logits(x, real).sum()
        flat[i] = held - 1e-2
        down = net.logits(x, real).sum()
        flat[i] = held
        assert abs((up - down) / 2e-2 - g.reshape(-1)[i]) < 2e-3 + 0.02 * abs(g.reshape(-1)[i])


def test_scores_every_row(documents, odd_texts):
    # Made-up texts with one made-up bad word.
    draw = np.random.default_rng(4)
    text = lambda bad, n=80: " ".join(["nastyword" if bad and i == n // 2 else f"w{draw.integers(60)}" for i in range(n)])
    labels = [i % 4 == 0 for i in range(400)]
    model = fit_toxicity([text(b) for b in labels], list(map(int, labels)))
    rows = odd_texts + [(100, text(False)), (101, text(True)), (102, text(True, 5000)), (103, text(False, 5000)), (None, None)]
    got = {r.doc_id: r for r in score_toxicity(documents(rows), model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert [got[i].predicted for i in (1, 2, 100, 101, 102, 103)] == [0, 0, 0, 1, 1, 0]


def test_without_labels_or_rows(documents):
    assert fit_toxicity(["a"], [0]) is None
    assert [tuple(r) for r in score_toxicity(documents([(1, "a")]), None).collect()] == [(1, 0.0, 0)]
    assert score_toxicity(documents([]), None).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").collect()}
    held = [r for r in toxicity_from(spark, folder).collect() if r.held_out and r.doc_id in truth]
    bad, good = ([r.score for r in held if truth[r.doc_id] == k] for k in (1, 0))
    auc = np.mean([[(b > g) + 0.5 * (b == g) for g in good] for b in bad])
    right = np.mean([r.predicted == truth[r.doc_id] for r in held])
    print("AUC", auc, "accuracy", right, len(bad), len(good))
    assert auc > 0.95 and right > 0.95
