from riskmart.plans.cards import card_trn_intake


def test_values_that_do_not_fit_are_set_aside(spark):
    rows = [("1", "a", "5", "1,50"), ("2", "a", "5", "9" * 20), ("3", "a", "9" * 25, "1"), ("4", "a", "5\n", "1"), ("5", "a", None, "1"), ("6", "a", "5", "9" * 60)]
    valid, aside = card_trn_intake(spark.createDataFrame(rows, "CARD_NUM string, TRN_TP string, TRN_COUNT string, TRN_AMT string"))
    assert [(r.CARD_NUM, r.TRN_COUNT, str(r.TRN_AMT)) for r in valid.collect()] == [("1", 5, "1.50")]
    assert sorted(r.CARD_NUM for r in aside.collect()) == ["2", "3", "4", "5", "6"]
