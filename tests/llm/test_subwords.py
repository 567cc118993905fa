import math
import os
import random

import pytest
from pyspark.sql import functions as F

from arpledger.llm import lm

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["The quick brown fox", "the  quick\n\nbrown\tfox ", "", None, " ", "naïve 日本語 🙂 x", "a" * 300, "The The the", "Grüße, Welt!", "a▁b ▁ c", "x=1.5;\u2003(y)  "]


def test_likelihood_sums_over_all_segmentations():
    weights = {"▁": math.log(0.2), "▁a": math.log(0.3), "a": math.log(0.1), "b": math.log(0.15), "ab": math.log(0.05), "<0xC3>": -5.0, "<0xA9>": -6.0}

    def total(text):
        return 1.0 if not text else sum(math.exp(weights[text[:n]]) * total(text[n:]) for n in range(1, len(text) + 1) if text[:n] in weights)
    for word in ("a", "ab", "abab", "bba"):
        assert lm.word_likelihood(word, weights, 2) == pytest.approx(math.log(total("▁" + word)))
    assert lm.word_likelihood("é", weights, 2) == pytest.approx(math.log(0.2) - 11)


def test_document_scores(frame):
    docs = [(1, "a b a"), (2, "B c"), (3, "a zzz"), (4, None), (5, "a b a"), (None, "q")]
    found = {r.doc_id: r for r in lm.score_documents(frame(docs, "doc_id long, text string"), F.col("doc_id").isin(1, 2, 4), PATH).collect()}
    counts = {"a": 2, "b": 2, "c": 1, "": 3}  # the empty word is the end
    n, v = 8, 4
    for doc_id, text in docs:
        tokens = [*(text or "").lower().split(), ""]
        r = found[doc_id]
        base = sum(math.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * (v + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert found[1].score == found[5].score > found[3].score
    assert lm.score_documents(frame([], "doc_id long, text string"), F.lit(True), PATH).collect() == []
