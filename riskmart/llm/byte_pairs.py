"""BPE encoding and decoding by forced boundaries.

Two neighbouring bytes that no vocabulary token holds side by side can never end up in one
token, so a text may be cut between them.  The fragments are encoded independently, each
distinct one once, and their ids are concatenated.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from riskmart.llm.texts import id_and_text, map_slices
from riskmart.llm.token_counts import byte_letters
from riskmart.llm.vocabulary import Memo

#: White space outside ASCII: texts that hold some are cut after ASCII characters only.
WIDE_BLANKS = re.compile("[\x85\xa0  -     　]")
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
CODE_POINT_STARTS = np.ones(256, bool)
CODE_POINT_STARTS[128:192] = False


class FragmentCoder:
    """Cuts texts at forced boundaries and codes the fragments.

    ``spec`` is the text of a byte-level BPE tokenizer file.  Besides the vocabulary, the
    tokenizer's split into words matters: it looks ahead after white space and reads "'s" and
    the like as words, so no cut follows white space, and one before an apostrophe follows a
    letter or digit only.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        read = json.loads(spec)
        self.special = [t["content"] for t in read["added_tokens"]]
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        byte_of = {c: b for b, c in enumerate(byte_letters())}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in read["model"]["vocab"].items()}
        self.bytes_of |= {t["id"]: t["content"].encode() for t in read["added_tokens"]}
        inside = np.zeros((256, 256), bool)
        for token in self.bytes_of.values():
            inside[list(token[:-1]), list(token[1:])] = True
        cut = ~inside & ~BLANKS[:, None] & CODE_POINT_STARTS[None, :]
        alnum = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
        cut[~alnum, ord("'")] = False
        self.cuts = {True: cut.ravel().copy()}
        cut[128:] = False
        self.cuts[False] = cut.ravel()
        self.memo = Memo(self.encode)

    def encode(self, fragments: list[bytes]) -> list[tuple[bytes, int, bytes]]:
        """Of each fragment: its ids in decimal joined by commas, their number, and the bytes they stand for."""
        coded = self.tokenizer.encode_batch_fast([x.decode() for x in fragments], add_special_tokens=False)
        return [(",".join(map(str, ids := x.ids)).encode(), len(ids), b"".join(map(self.bytes_of.__getitem__, ids))) for x in coded]

    def fragments(self, text: str) -> list[bytes]:
        if self.cut_special and any(x in text for x in self.special):
            return [f for part in self.cut_special.split(text) if part for f in ([part.encode()] if part in self.special else self._cut(part))]
        return self._cut(text)

    def _cut(self, text: str) -> list[bytes]:
        raw = text.encode()
        if not raw:
            return []
        codes = np.frombuffer(raw, np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        cuts = self.cuts[text.isascii() or not WIDE_BLANKS.search(text)]
        at = [0, *(np.flatnonzero(cuts[pairs]) + 1).tolist(), len(raw)]
        return [raw[i:j] for i, j in zip(at, at[1:], strict=False)]


@lru_cache(maxsize=2)
def _coder(spec: str) -> FragmentCoder:
    return FragmentCoder(spec)


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_tokens, ids and decoded of every row.

    ``ids`` holds the decimal ids joined by commas, ``decoded`` the text that they stand for.  A
    null or empty text has no ids.  Strings of special tokens inside a text become those tokens,
    as the tokenizer's own library takes them; nothing is truncated or padded.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        coder = _coder(spec.value)

        def work(part):
            coder.memo.start()
            number = coder.memo.numbers.__getitem__
            found = [list(map(number, coder.fragments(t))) for t in part.column("text").to_pylist()]
            values = coder.memo.settle()
            out = {"doc_id": part.column("doc_id"), "n_tokens": [], "ids": [], "decoded": []}
            for own in found:
                ids, counts, decoded = zip(*map(values.__getitem__, own), strict=True) if own else ((), (), ())
                out["n_tokens"].append(sum(counts))
                out["ids"].append(b",".join(ids).decode())
                out["decoded"].append(b"".join(decoded).decode(errors="replace"))
            return out

        return work

    return map_slices(id_and_text(docs), "doc_id long, n_tokens long, ids string, decoded string", start)
