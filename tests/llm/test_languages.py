from riskmart.llm.languages import fit_languages, identify_languages
from riskmart.llm.queries import languages_from

# Short sentences made up for the tests.
EN = "The cat sat on the mat and then it went to the other room with the dog. "
DE = "Die Katze liegt auf dem Teppich und der Hund schläft nicht in der Küche. "


def test_names_languages_and_mixtures(spark, documents, odd_texts):
    model = fit_languages(spark.createDataFrame([(EN * 5, "en"), (DE * 5, "de"), (None, "en"), (EN, None)], "text string, lang string"))
    rows = [(1, EN), (2, DE.upper()), (3, EN * 3 + DE), (4, None), (5, ""), (6, "12 -- !?")]
    got = {r.doc_id: r for r in identify_languages(documents(rows), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert got[1].languages == ["en"] and got[3].languages == ["en", "de"] and 0.6 < got[3].score < 0.9
    odd = identify_languages(documents(odd_texts), model).collect()
    assert len(odd) == len(odd_texts) and all(0 <= r.score <= 1 for r in odd)


def test_nothing_learned_and_no_rows(spark, documents):
    model = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert [tuple(r) for r in identify_languages(documents([(1, EN)]), model).collect()] == [(1, "und", 0.0, [])]
    assert identify_languages(documents([]), model).count() == 0


def test_held_out_accuracy(spark, sf_dir):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in languages_from(spark, sf_dir).collect() if r.held_out]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.95
