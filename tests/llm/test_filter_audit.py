import random
import re
from collections import defaultdict
from itertools import permutations

from arpledger.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failures(docs):
    """The filters that each document fails, told from the rules one by one."""
    for doc_id, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search("[#$%&*|]", text) is not None,
                  "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in docs)}
        yield doc_id, source or "", {f for f, fails in failed.items() if fails}


def test_every_order_equals_applying_the_filters_in_turn(frame):
    rng = random.Random(5)
    plain = " ".join(f"word{i}" for i in range(220))
    texts = [plain, plain + " #", plain + " É" * 300, "A" * 40 + plain, "a b c", "", None, "x y\x1cz " * 250, plain + "BIG & LOUD" * 9]
    docs = [(i if rng.random() < .9 else i // 2, rng.choice(texts), rng.choice(["web", "news", None, ""])) for i in range(120)] + [(None, plain, "web")] * 2
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)] + [(4, 1, 1), (4, 0, 0), (None, 1, 1)]
    found = filter_audit.audit_filters(frame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS mask", "'x' AS part"),
                                       frame(labels, "doc_id long, quality int, toxic int")).collect()

    good = {d for d, q, _ in labels if q == 1 and d is not None}
    toxic = {d for d, _, t in labels if t == 1 and d is not None}
    parts = defaultdict(list)
    for doc_id, part, failed in failures(docs):
        parts[part].append((doc_id, failed))
    expected, shapley = {}, defaultdict(int)
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = members
            for step, f in enumerate(order, 1):
                gone, before = [m for m in left if f in m[1]], left
                left = [m for m in left if f not in m[1]]
                shapley[part, f] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(f in m[1] for m in members) - sum(f in m[1] for m in before),
                    sum(m[1] == {f} for m in members), sum(m[0] in good for m in gone), sum(m[0] in toxic for m in gone))
    assert len(found) == len(expected) == 3 * 600
    for r in found:
        key = r.part, r.filter_order, r.step
        assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == expected[key], key
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]


def test_empty_tables(frame):
    docs, labels = frame([(1, "a", "s")], "doc_id long, text string, source string"), frame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
    assert filter_audit.audit_filters(docs, labels).filter("good_lost + toxic_lost > 0").count() == 0
