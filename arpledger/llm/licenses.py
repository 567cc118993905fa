"""Find license notices in documents by an exact set-containment join."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.llm.text import plain_words, read, rows

# Phrases that name a license wherever their words follow one another.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Usual notices of public licenses and the label of each.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This is free and unencumbered software released into the public domain": "unlicense",
}

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, notices array<struct<label: string, line: int, containment: double>>")


def token_frequency(docs: DataFrame, tokens: set[bytes]) -> dict[bytes, int]:
    """In how many documents each of the given words stands; counted over all of them."""
    def count(batches):
        found = Counter()
        for (text,) in rows(batches, "text"):
            found.update(tokens.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["token", "n"])
    counts = docs.select(F.col("text").cast("string")).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {bytes(r.token): r.n for r in counts.collect()}  # one row per word of the notices at most


class NoticeIndex:
    """Notices as word sets in order of global frequency, rarest first.

    A block is a run of consecutive words, whatever lines they stand on.  It is
    ``1 / threshold`` times as long as the notice, which leaves room for foreign words
    in between.  It holds enough of a notice only if it has one of the words in the
    notice's prefix: with ``need`` words required, the first ``size - need + 1``.
    """

    def __init__(self, notices: dict[str, str], frequency: dict[bytes, int], threshold: float):
        self.prefixes: dict[bytes, list[int]] = defaultdict(list)
        self.notices = []
        for number, (text, label) in enumerate(notices.items()):
            words = plain_words(text)
            ordered = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(threshold * len(ordered) - 1e-9)
            self.notices.append((label, frozenset(ordered), need, math.ceil(len(words) / threshold - 1e-9)))
            for word in ordered[:len(ordered) - need + 1]:
                self.prefixes[word].append(number)

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float]]:
        """First word, label and containment of every place that holds enough of a notice.

        Of places of one notice that overlap, the fullest counts, then the earliest.
        """
        opened, out = defaultdict(list), []
        for at, word in enumerate(words):
            if word in self.prefixes:
                for number in self.prefixes[word]:
                    opened[number].append(at)
        for number, openings in opened.items():
            label, notice, need, length = self.notices[number]
            taken = set()
            for missing, first, last in sorted(self._places(words, openings, notice, need, length)):
                if taken.isdisjoint(range(first, last + 1)):
                    taken.update(range(first, last + 1))
                    out.append((first, label, 1 - missing / len(notice)))
        return sorted(out)

    @staticmethod
    def _places(words: list[bytes], openings: list[int], notice: frozenset[bytes], need: int, length: int):
        """Missing words, first and last word of each block around ``openings`` that holds enough."""
        held, counts, done = deque(), Counter(), 0
        for opening in openings:
            for at in range(max(done, opening - length + 1), min(len(words), opening + length)):
                if words[at] not in notice:
                    continue
                held.append(at)
                counts[words[at]] += 1
                while at - held[0] >= length or counts[words[held[0]]] > 1:
                    gone = words[held.popleft()]
                    counts[gone] -= 1
                    if not counts[gone]:
                        del counts[gone]
                if len(counts) >= need:
                    yield len(notice) - len(counts), held[0], at
            done = opening + length


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """Label documents by the phrases and notices in their whole text.

    ``notices`` lists every place that holds at least ``threshold`` of a notice's
    distinct words close together, also across line ends, and the line (from 0) it begins on; ``n_base`` counts the places of ``PHRASES`` and ``first_word`` and
    ``last_word`` give their smallest and largest start (words from 0).  ``score`` is 1
    with a phrase, else the largest containment found, else 0.  Null text is
    empty; every row of ``docs`` gives one row, repeated or without id as it is.
    """
    notices = NOTICES if notices is None else notices
    vocabulary = {w for text in notices for w in plain_words(text)}
    index = NoticeIndex(notices, token_frequency(docs, vocabulary), threshold)
    phrases = [(f" {phrase} ".encode(), label) for phrase, label in PHRASES.items()]

    def scan(batches):
        for batch in batches:
            out = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = plain_words(text)
                joined = b" " + b" ".join(words) + b" "
                starts, base = [], set()
                for phrase, label in phrases:
                    at, word, counted = joined.find(phrase), 0, 0
                    while at >= 0:
                        word, counted = word + joined.count(b" ", counted, at), at
                        starts.append(word)
                        base.add(label)
                        at = joined.find(phrase, at + 1)
                found = index.matches(words)
                if found:
                    ends = list(accumulate(len(plain_words(line)) for line in text.split("\n")))
                    found = [{"label": label, "line": bisect_right(ends, first), "containment": part} for first, label, part in found]
                out.append({"doc_id": doc_id, "n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
                            "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                            "labels": ",".join(sorted(base | {m["label"] for m in found})),
                            "score": 1.0 if base else max((m["containment"] for m in found), default=0.0), "notices": found})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    integer = pa.int64()
    schema = pa.schema([*((n, integer) for n in ("doc_id", "n_words", "n_base", "first_word", "last_word")), ("base_labels", pa.string()),
                        ("labels", pa.string()), ("score", pa.float64()),
                        ("notices", pa.list_(pa.struct([("label", pa.string()), ("line", pa.int32()), ("containment", pa.float64())])))])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, RESULT)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of all documents."""
    return find_licenses(read(spark, data_dir, "documents"))
