import random

import numpy as np

from arpledger.llm import near_dedup


def word_sets(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(docs):
    sets = {d: word_sets(t) for d, t in docs}
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {d: (len(s), root(d), root(d) == d) for d, s in sets.items()}


def test_groups_equal_brute_force(frame):
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(60))
    docs = []
    for family in range(12):
        base = [f"w{rng.randrange(2000)}" for _ in range(150)]
        docs.append(" ".join(base))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9999)}"
            docs.append(" ".join(copy))
    docs += [passage + " " + " ".join(f"q{rng.randrange(9999)}" for _ in range(100)) for _ in range(60)]
    docs += ["", None, " \n", "one two", "ONE\ttwo", "one", "a b c d e", "a b c d e f", "same " * 5000, "same " * 6]
    rng.shuffle(docs)
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    found = near_dedup.near_duplicates(frame(rows, "doc_id long, text string, component string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force([r[:2] for r in rows])


def test_rows_without_id_and_repeated_rows(frame):
    text = "a few words that are the same everywhere"
    found = near_dedup.near_duplicates(frame([(None, text), (4, text), (2, text), (2, text)], "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in found) == [(0, None, True), (2, 2, True), (2, 2, True), (4, 2, False)]
    assert near_dedup.near_duplicates(frame([], "doc_id long, text string")).collect() == []


def test_signatures_within_the_distance_share_a_key():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a = rng.integers(0, 65536, near_dedup.SYMBOLS).astype(np.uint16)
        b = a.copy()
        b[rng.choice(near_dedup.SYMBOLS, near_dedup.MAX_DIFFERENCE, replace=False)] ^= 1
        keys = near_dedup.chunk_keys(np.stack([a, b]))
        assert np.isin(keys[0], keys[1]).any()


def test_blocks_of_a_large_group(frame, monkeypatch):
    rng = random.Random(1)
    base = [f"w{i}" for i in range(100)]
    docs = []
    for i in range(80):
        copy = list(base)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(100)] = f"x{rng.randrange(9999)}"
        docs.append((i, " ".join(copy)))
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    found = near_dedup.near_duplicates(frame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(docs)
