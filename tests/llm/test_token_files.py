import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from arpledger.llm import token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", None, " ", "A b", "don't  stop'll", "a\tb\x1cc\x85d　e", "É é ́x ΑΣ ΣΑΣ. İ", "x<|endoftext|>y <|ENDOFTEXT|>", "日本 語 12a3",
         "one two\nthree, four.", "\r\n\r\n", "word" * 3000, "many words " * 4000]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(VOCABULARY)


def ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_documents_come_back_in_ascending_order(frame, tokenizer, tmp_path):
    docs = [(i * 37 % 101 - 50, t) for i, t in enumerate(TEXTS * 4)]
    found = token_files.stored_tokens(frame(docs, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS part"), VOCABULARY, str(tmp_path)).collect()
    start, expected = 0, set()
    for doc_id, text in sorted(docs, key=lambda d: d[0]):
        own = ids(tokenizer, text)
        expected.add((doc_id, start, len(own), zlib.crc32(np.array(own, "<u4").tobytes())))
        start += len(own)
    assert {tuple(r) for r in found} == expected and len(found) == len(docs)


def test_repeated_and_missing_keys(frame, tokenizer, tmp_path):
    docs = [(7, f"copy {i}") for i in range(60)] + [(7, "copy 1"), (None, "no key"), (None, None), (3, "three"), (9, "nine")]
    table = frame(docs, "doc_id long, text string")
    found = token_files.stored_tokens(table, VOCABULARY, str(tmp_path)).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, None, 3, *[7] * 61, 9]
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    direct = token_files.get(str(tmp_path), 1, 7)
    assert sorted(d.tolist() for d in direct) == sorted(ids(tokenizer, t) for d, t in docs if d == 7)
    assert token_files.get(str(tmp_path), 1, 8) == []
    assert token_files.stored_tokens(table.limit(0), VOCABULARY, str(tmp_path / "none")).collect() == []


def test_hash_is_minimal_and_perfect():
    keys = np.unique(np.array([random.Random(1).randrange(-2 ** 63, 2 ** 63) for _ in range(20_000)] + list(range(5000)), np.int64))
    index = token_files.KeyIndex.load(token_files.KeyIndex.build(keys, np.stack([keys, keys, keys], axis=1)).dump())
    assert np.sort(index.slots(keys)).tolist() == list(range(len(keys)))
    first, count = index.find(keys)
    assert (count == 1).all() and (index.places[first, 0] == keys).all()
    strangers = np.setdiff1d(np.arange(10_000, 60_000), keys)
    assert index.find(strangers)[1].sum() <= 2
