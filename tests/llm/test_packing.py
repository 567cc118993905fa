import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from arpledger.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
ODD = ["", " ", "a", "  a", "a  b", "a \n b", "\n\n x\t y", "a ", "x\x1c y", "don't  stop 'll", "a\x85b \x85 c", "<|endoftext|> a", "a  <|endoftext|>\n<|endoftext|><|endof b",
       "日本 語 12a 3", "one two\nthree, four.", None]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_token_ids_equal_the_tokenizer(tokenizer):
    for text in ODD:
        assert packing.token_bytes(text, VOCABULARY) == np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes(), text


def test_documents_fill_sequences_without_gaps(frame, tokenizer):
    texts = {i: t for i, t in enumerate([*ODD, *("word " * n for n in range(1, 150, 7)), "long " * 1000])}
    found = packing.pack_documents(frame(list(texts.items()), "doc_id long, text string"), VOCABULARY, 64).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        start = 0
        for k, r in enumerate(sorted(documents[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, start) and (k == 0 or r.length == 64)
            assert r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
    total = sum(r.length for r in found)
    assert len(sequences) <= 1.1 * total / 64 + 2


def test_sum_of_squares_takes_the_gap_that_evens_out_counts():
    # 6 and 5 open two bins of 10; 4 closes the first, 5 the second.
    bins, offsets = packing.sum_of_squares(np.array([6, 5, 5, 4]), 10)
    assert bins[0] == bins[3] and bins[1] == bins[2] and bins[0] != bins[1]
    assert list(offsets) == [0, 0, 5, 6]


def test_clashing_columns_and_empty_table(frame):
    rows = frame([(1, 3, 9)], "a long, length long, offset long")
    assert packing.pack(rows, 10).collect()[0].offset == 0
    assert packing.pack(rows.limit(0), 10).count() == 0
