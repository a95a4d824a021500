import os
import random

import pytest

from riskmart.llm.byte_pairs import encode_texts
from riskmart.llm.token_counts import count_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def scrambled(n):
    """Random texts of the characters on which splits depend."""
    r = random.Random(5)
    bits = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", "é", " ", " ", "A", "1", "12", "!", ".", "the", "ing", "😀", "é", "'S", "<|endoftext|>", "Σ", "_", "²", "\x85", "\x1c"]
    return ["".join(r.choices(bits, k=r.randint(1, 25))) for _ in range(n)]


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_counts_match_the_tokenizers_library(documents, odd_texts):
    rows = odd_texts + list(enumerate(scrambled(1500), 100))
    t = library("word_bpe_49k.json")
    want = {i: (len((x or "").encode()), len(t.encode(x or "", add_special_tokens=False).ids)) for i, x in rows}
    got = count_tokens(documents(rows), os.path.join(FOLDER, "word_bpe_49k.json")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == want
    assert all(r.over_limit == (r.n_tokens > 2048) for r in got) and any(r.over_limit for r in got)


def test_ids_and_texts_match_the_tokenizers_library(documents, odd_texts):
    rows = odd_texts + list(enumerate(scrambled(1500), 100))
    t = library("byte_bpe_50k.json")
    want = {}
    for i, x in rows:
        ids = t.encode(x or "", add_special_tokens=False).ids
        want[i] = (len(ids), ",".join(map(str, ids)), t.decode(ids, skip_special_tokens=False))
    got = encode_texts(documents(rows), os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    assert {r.doc_id: (r.n_tokens, r.ids, r.decoded) for r in got} == want


def test_empty_table_gives_no_rows(documents):
    assert count_tokens(documents([]), os.path.join(FOLDER, "word_bpe_49k.json")).count() == 0
    assert encode_texts(documents([]), os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
