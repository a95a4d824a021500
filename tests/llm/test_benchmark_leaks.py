import random
from itertools import combinations

from riskmart.llm.benchmark_leaks import benchmark_leaks

R = random.Random(3)


def made(n):
    return [f"w{R.randint(0, 4000)}" for _ in range(n)]


def test_finds_exact_and_changed_passages_only(spark, documents, odd_texts):
    items = [made(40), made(16), made(12), made(5)]
    table = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(None, "x " * 20), (9, None), (10, "")], "item_id long, text string")
    changed = items[0].copy()
    changed[7] = changed[20] = changed[33] = "other"
    rows = odd_texts + [(100, " ".join(made(200) + items[0] + made(50))), (101, " ".join(changed).upper()), (102, ", ".join(made(3) + items[1])), (103, " ".join(items[2])), (104, " ".join(made(300))),
                        (105, " ".join(made(30) + items[0][10:30] + made(30))), (106, " ".join(made(30) + items[0][:8] + made(30))), (107, " ".join(items[3] + made(40)))]
    rows += [(100, rows[-8][1]), (None, " ".join(items[0]))]
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(documents(rows), table).collect()}
    assert got == {(100, 0), (101, 0), (102, 1), (103, 2), (105, 0), (107, 3)}


def test_finds_passages_wherever_words_are_changed(spark, documents):
    items = {n: made(n) for n in (10, 11, 12, 13, 60)}
    texts = [(60, [w if i % 5 else "other" for i, w in enumerate(items[60])])]
    for n, changed in ((10, 2), (11, 2), (12, 3), (13, 3)):
        texts += [(n, ["other" if i in places else w for i, w in enumerate(items[n])]) for places in combinations(range(n), changed)]
    table = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string")
    found = benchmark_leaks(documents([(k, " ".join(made(5) + x + made(5))) for k, (_, x) in enumerate(texts)]), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(k, n) for k, (n, _) in enumerate(texts)}


def test_finds_short_items_word_for_word(spark, documents):
    items = {n: made(n) for n in range(1, 10)}
    table = spark.createDataFrame([(n, " ".join(x)) for n, x in items.items()], "item_id long, text string")
    other = lambda n: [f"z{i}" for i in range(n)]
    rows = [(n, " ".join(other(7) + x + other(4) + x)) for n, x in items.items()] + [(10 + n, " ".join(x)) for n, x in items.items()]
    rows += [(20, " ".join(items[3][:2] + other(5))), (21, " ".join(other(30)))]
    got = {(r.doc_id, r.item_id, r.n_equal, r.n_words) for r in benchmark_leaks(documents(rows), table).collect()}
    assert got == {(k + n, n, n, n) for n in items for k in (0, 10)}


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(documents([(1, "a " * 30)]), none).count() == 0
    assert benchmark_leaks(documents([]), none).count() == 0
