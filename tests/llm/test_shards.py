import zlib

from pyspark.sql import functions as F

from riskmart.llm.shards import permuted, shuffled_shards


def test_permutation_is_one_to_one_and_has_a_reverse(spark):
    for n in (1, 2, 3, 7, 10, 101, 4096, 5000):
        rows = spark.range(n).withColumn("at", permuted(F.col("id"), n, 3)).withColumn("back", permuted(F.col("at"), n, 3, back=True)).collect()
        assert sorted(r.at for r in rows) == list(range(n))
        assert all(r.back == r.id for r in rows)


def test_order_is_mixed(spark):
    at = [r.at for r in spark.range(5000).orderBy("id").select(permuted(F.col("id"), 5000, 0).alias("at")).collect()]
    rising = sum(a < b for a, b in zip(at, at[1:]))
    assert 2300 < rising < 2700
    assert len({x % 24 for x in at[:60]}) > 15


def test_shards_are_even_with_gapless_slots(documents, odd_texts):
    rows = odd_texts + [(1, "again"), (None, "no id"), (None, "no id")] + [(i, "same") for i in range(100, 180)]
    got = shuffled_shards(documents(rows), 7).collect()
    assert len(got) == len(rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    text = dict(odd_texts)
    for r in got:
        if r.doc_id in text and r.doc_id != 1:
            raw = (text[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(raw) + 8, zlib.crc32(raw), "rows", None)


def test_same_shards_for_other_partitions_and_for_an_empty_table(documents, odd_texts):
    one, two = (sorted(map(tuple, shuffled_shards(documents(odd_texts, n), 4).collect())) for n in (1, 5))
    assert one == two
    assert shuffled_shards(documents([]), 4).count() == 0
