import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs, over several partitions."""

    def build(rows, parts=3):
        full = [(i, t, "en", "made", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(full, DOCS).repartition(parts)

    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up for the tests: empty, null, blank, long, wide and broken-up ones."""
    return [
        (1, None), (2, ""), (3, " "), (4, "\n\n"), (5, "one"), (6, "It's a test, isn't it?  They'll see  \n\n  me."), (7, "word " * 3000),
        (8, "Été à l'œuvre: 12,5 € — naïve    x  y"), (9, "日本語のテキスト😀😀 mixed"), (10, "a<|endoftext|> b <|startoftext|>"), (11, "x" * 5000),
        (12, "!'s ''s 's'S \t\ttabs\r\nends  "), (13, "ΑΣ ΟΔΟΣ İstanbul ǅ"), (14, "tab\x1cfile\x85next"), (15, "one"), (16, "é café ½ ² Ⅷ ٣"),
        (17, "don'T we'RE aaa aaaa aaaaa ------ ===="), (18, "퟿ ﻿bom \x00nul"),
    ]
