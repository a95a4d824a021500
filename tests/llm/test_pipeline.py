import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

LINE = "A line that is long enough and stands in many documents."


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_takes_effect(spark, documents, odd_texts, tmp_path):
    body = lambda k: " ".join(f"w{k}x{i}" for i in range(40))
    leak = " ".join(f"b{i}" for i in range(25))
    rows = odd_texts + [(100 + i, f"{body(i)}\n{LINE}") for i in range(6)] + [(200, body(1)), (201, f"{body(50)} {leak}"), (None, "no id")]
    docs = documents(rows).withColumnRenamed("source", "n_lines")  # a column named like one that an operator makes
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = [docs]
    for _, stage in corpus_pipeline.STAGES:
        seen.append(stage(spark, seen[-1], str(tmp_path)))
    assert all(d.columns == docs.columns and d.dtypes == docs.dtypes for d in seen[:-1])
    ids = [{r.doc_id for r in d.select("doc_id").collect()} for d in seen]
    assert {1, 2, 3, 4} == ids[0] - ids[1]
    assert ids[1] == ids[2]
    lined = {r.doc_id for r in seen[2].where(seen[2].text.contains(LINE)).collect()}
    assert lined == {105}
    assert ids[2] - ids[3] == {15, 200} and ids[3] - ids[4] == {201} and ids[4] == ids[5]


def test_missing_languages_are_filled_and_drop_nothing(spark, documents):
    english, german = "the weather is nice and the children are playing", "das Wetter ist schön und die Kinder spielen draußen"
    docs = documents([(1, english), (2, german), (3, english[4:]), (4, german[4:]), (5, "12 + 3")])
    label = F.when(F.col("doc_id") == 1, "en").when(F.col("doc_id") == 2, "de")
    first = lambda lang: {r.doc_id: r.lang for r in corpus_pipeline.fill_languages(spark, docs.withColumn("lang", lang), "").collect()}
    assert first(label) == {1: "en", 2: "de", 3: "en", 4: "de"}
    assert first(F.lit(None).cast("string")) == dict.fromkeys((1, 2, 3, 4))


def test_runs_over_a_data_folder(spark, data_root):
    out = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert 100 < out.count() < 200 and out.columns == ["doc_id", "n_tokens", "ids"]
