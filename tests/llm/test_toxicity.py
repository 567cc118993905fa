import random

import pytest

from arpledger.llm import toxicity


@pytest.fixture(scope="module")
def documents(frame):
    """Made-up texts: toxic ones hold words that begin with one of two stems of their language."""
    rng = random.Random(2)
    stems = {"aa": ["grumb", "snarl"], "bb": ["zorka", "vexum"]}
    docs, labels = [], []
    for i in range(1600):
        lang = rng.choice(["aa", "bb"])
        words = ["".join(rng.choice(["ba", "di", "ko", "lu", "me", "ta"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(5, 80))]
        toxic = rng.random() < 0.3
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = rng.choice(stems[lang]) + rng.choice(["ba", "di", "ko", "lu", ""])
        docs.append((i, " ".join(words), lang))
        labels.append((i, int(toxic)))
    return frame(docs, "doc_id long, text string, lang string"), frame(labels, "doc_id long, toxic int"), dict(labels)


def test_without_labels_or_with_one_kind(frame):
    docs = frame([(1, "some text", "aa"), (2, "more text", "aa")], "doc_id long, text string, lang string")
    for labels in ([], [(1, 0), (2, 0)]):
        table = frame(labels, "doc_id long, toxic int")
        assert toxicity.flag_toxic(docs, *toxicity.fit(docs, table)).count() == 2
        assert toxicity.find_toxic(docs, table).count() == 2
    assert toxicity.find_toxic(docs.limit(0), table).count() == 0


def test_threshold_lies_in_the_gap():
    import numpy as np
    assert toxicity.calibrate(np.array([0.9, 0.7, 0.2, 0.1]), np.array([1, 1, 0, 0])) == 0.5
    assert 0.2 < toxicity.calibrate(np.array([0.4, 0.3, 0.2, 0.1]), np.array([1, 1, 0, 0])) < 0.3


def test_thresholds_count_all_labelled_rows(frame):
    """Made-up texts: every toxic one has a word that 300 of 3,900 clean ones have too; half of them also have one of their own."""
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        words = [rng.choice(["badi", "kolu", "meta", "dita", "luba"]) for _ in range(12)]
        toxic = i < 100
        words[3] = "grumb" if i < 400 else words[3]
        words[8] = "snarl" if i < 50 else words[8]
        rows.append((i, " ".join(words), "aa", int(toxic)))
    labelled = frame(rows, "doc_id long, text string, lang string, toxic int")
    found = toxicity.flag_toxic(labelled, *toxicity.fit(labelled, labelled.select("doc_id", "toxic"), max_rows=160)).collect()
    # Flagging the shared word as well would give an F1 of 0.4, the other word alone gives 0.67.
    assert sum(r.toxic for r in found if r.doc_id >= 100) < 60
    assert sum(r.toxic for r in found if r.doc_id < 50) > 40
