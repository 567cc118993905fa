import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from arpledger.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_score(docs, query):
    """Scores of all documents, by the formula and without an index."""
    counts = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    weights = {term: math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in counts) + 1))) for term in set(terms(query))}
    for doc_id, own in counts:
        m = 100 - 90 + 90 * own.total() * total // length
        score = sum(weight * (10 ** 9 * own[term] // (1000 * own[term] + 8 * m)) for term, weight in weights.items() if own[term])
        if score > 0:
            yield -score, math.inf if doc_id is None else doc_id


def some_documents(count, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    return [(i * 7 % 1009, " ".join(rng.choices(vocabulary, weights, k=rng.choice([1, 5, 40, 200])))) for i in range(count)]


@pytest.mark.parametrize("shard_docs, block", [(16, 2), (1000, 8), (64, 128)])
def test_ranks_equal_scores_of_all_documents(frame, tmp_path, shard_docs, block):
    docs = some_documents(400, 3) + [(5000, None), (5001, " .,-"), (5002, "W1 w1,W2"), (None, "rare w3"), (5003, "É é ÉÉ x"), (5004, "w9 " * 5000)]
    docs += [(i, "copy of w4 and w250") for i in range(2000, 2030)]
    queries = [(1, "w0 w1 w2 w250 w299"), (2, "W17-w18 w17"), (3, "unknown"), (4, None), (5, "É rare"), (6, "w250 copy"), (7, "w0"), (8, "w9 w1 w0 w3"),
               (8, "w44"), (None, "w5"), *((i, " ".join(f"w{random.Random(i * j).randrange(300)}" for j in range(1, 20))) for i in range(10, 40))]
    index = ranking.build_index(frame(docs, "doc_id long, text string"), str(tmp_path / "index"), shard_docs, block)
    found = ranking.rank_documents(index, frame(queries, "item_id long, text string"), str(tmp_path)).collect()
    texts = {}
    for item, text in queries:
        texts[item] = f"{texts.get(item, '')} {text or ''}"
    expected = {(item, rank, None if doc == math.inf else doc, -score) for item, text in texts.items()
                for rank, (score, doc) in enumerate(sorted(every_score(docs, text))[:10], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_blocks_without_a_possible_winner_stay_packed():
    # One document has the rare term; the common term's other blocks cannot help.
    words = [np.array([0, 1] if i == 700 else [0]) for i in range(1000)]
    shard = ranking.ShardSearch(ranking.index_shard(list(range(1000)), words, np.array([5, 9], np.uint64), 10), 1000, 1001)
    places, scores = shard.best(np.array([5, 9], np.uint64), np.array([1, 6000]), 1)
    assert places.tolist() == [700] and shard.unpacked == 2


def test_numbers_come_back():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2 ** 31, 5])
    assert ranking.unpack_numbers(ranking.pack_numbers(numbers)[0]).tolist() == numbers.tolist()


def test_empty_tables(frame, tmp_path):
    docs, queries = frame([], "doc_id long, text string"), frame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(ranking.build_index(docs, str(tmp_path / "a")), queries, str(tmp_path / "b")).count() == 0
    index = ranking.build_index(frame([(1, "a", 3)], "doc_id long, text string, terms int"), str(tmp_path / "c"))
    assert ranking.rank_documents(index, queries.limit(0), str(tmp_path / "d")).count() == 0
