import math
import random
import re
import textwrap

from arpledger.llm.licenses import NOTICES, find_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def brute_force(text, threshold=0.8):
    words = WORD.findall(lower(text))
    places, base = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = [i for i in range(len(words)) if words[i:i + len(parts)] == parts]
        places += at
        base |= {label} if at else set()
    labels = set(base)
    for notice, label in NOTICES.items():
        wanted = WORD.findall(lower(notice))
        length = math.ceil(len(wanted) / threshold)
        for start in range(max(1, len(words) - length + 1)):
            if len(set(wanted) & set(words[start:start + length])) >= threshold * len(set(wanted)):
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels))


def test_labels_equal_brute_force(frame):
    notices = list(NOTICES)
    texts = [None, "", "CC-BY cc by\nCC by", "all rights\nreserved. All   Rights é reserved", "succ by", "general public licenses", "x" * 50_000,
             *notices, *(n.upper() + "!" for n in notices), *(" ".join(n.split()[1:]) for n in notices), *(" ".join(n.split()[:-2]) for n in notices),
             *(n.replace(" ", "\n") for n in notices), "\n".join(notices), "words the a version under license " * 30,
             *("/*\n * " + "\n * ".join(textwrap.wrap(n, 40)) + "\n */" for n in notices)]
    rng, vocabulary = random.Random(3), " ".join(notices).split() + ["\n"] * 20
    texts += [" ".join(rng.choices(vocabulary, k=200)) for _ in range(50)]
    texts += [" ".join(w for w in rng.choice(notices).split() for w in [w] + ["other"] * (rng.random() < 0.3)) for _ in range(50)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "CC BY", "y")]
    found = find_licenses(frame(rows, "doc_id long, text string, labels string")).collect()
    texts = {i: t for i, t, _ in rows}
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) == brute_force(texts[r.doc_id]), texts[r.doc_id]
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_wrapped_notice_is_found_and_scattered_words_are_not(frame):
    mit = next(n for n in NOTICES if n.startswith("Permission"))
    wrapped = "int x;\n# " + mit.replace("obtaining a copy ", "obtaining a copy\n# ")
    filler = " word" * 40
    texts = [wrapped, f"released{filler} under{filler} the{filler} license", f"{mit} {mit}\n{mit}", "Released under the terms\nof the MIT License"]
    found = {r.doc_id: r for r in find_licenses(frame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[i].labels for i in range(4)] == ["mit", "", "mit", "mit"]
    assert [tuple(n) for n in found[0].notices] == [("mit", 1, 1.0)]
    assert [n.line for n in found[2].notices] == [0, 0, 1]


def test_text_with_very_many_phrases(frame):
    [found] = find_licenses(frame([(1, "cc by x " * 200_000)], "doc_id long, text string")).collect()
    assert (found.n_base, found.first_word, found.last_word) == (200_000, 0, 599_997)


def test_empty_table(frame):
    assert find_licenses(frame([], "doc_id long, text string")).collect() == []
