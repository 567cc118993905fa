from arpledger.llm.line_dedup import drop_repeated_lines

UPPER = {c: c + 32 for c in range(65, 91)}


def brute_force(docs):
    first = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            key = line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
            if len(key) >= 10 and doc_id is not None:
                first.setdefault(key, set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").translate(UPPER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True)
                if doc_id is None or len(key) < 10 or min(first[key]) == doc_id]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def test_repeated_lines_stay_in_the_first_document_only(frame):
    docs = [(3, "A shared line here\nown line of three\nshort\n"), (1, "  a SHARED line here\t\nshort\n\nrepeat within one\nrepeat within one"),
            (2, "a shared line here"), (4, None), (5, ""), (6, "ÄÖÜ unlike lower\näöü unlike lower"), (7, "äöü unlike lower\n" * 3000),
            (8, "repeat within one\nx"), (8, "repeat within one\nx"), (None, "a shared line here\nonly without id"), (9, "only without id"),
            *((i, f"line number {i % 50} of many\nown {i}" ) for i in range(20, 320))]
    rows = frame([(a, b, 7) for a, b in docs], "doc_id long, text string, n_lines int")
    found = [(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(rows).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted(found, key=order) == sorted(brute_force(docs), key=order)


def test_empty_table(frame):
    assert drop_repeated_lines(frame([], "doc_id long, text string")).collect() == []
