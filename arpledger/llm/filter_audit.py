"""Audit how document filters interact: what each removes in every order they can be applied in.

Each document fails some of the filters, which makes it one of ``2 ** filters`` mask cells.
A walk over all subsets of filters in Gray-code order toggles one filter at a time and stores how
many documents survive each subset.  Any order of filters is a path through
these states, so what a step removes is the difference of two of them.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import batched, read, rows

# One letter for each filter; the last is repetition of a text, which takes the whole table to tell.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITAL_PERCENT = 200, 50, 2
MARKS = re.compile("[#$%&*|]")
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(text: str) -> int:
    """Bits of the filters that a text fails by itself.

    Bit 0: too few words; 1: too many of them repeat; 2: too many capitals; 3: a mark of code or markup.
    """
    data = text.encode("utf-8", "replace")
    words = data.split()
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * (len(data) - len(data.translate(None, CAPITALS))) > MAX_CAPITAL_PERCENT * len(text)) << 2
            | (MARKS.search(text) is not None) << 3)


def subset_survivors(cells: np.ndarray) -> np.ndarray:
    """Survivors of every subset of filters, from the documents in each mask cell (first axis: 2 ** filters masks).

    ``failures`` counts the active filters that each cell fails; a cell leaves the survivors when
    its count leaves 0 and returns when it is back at 0.
    """
    masks = np.arange(len(cells))
    failures, survivors = np.zeros(len(cells), np.int64), cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = survivors
    active = 0
    for step in range(1, len(cells)):
        toggled = (step & -step).bit_length() - 1
        active ^= 1 << toggled
        failing = masks >> toggled & 1 == 1
        if active >> toggled & 1:
            survivors = survivors - cells[failing & (failures == 0)].sum(axis=0)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            survivors = survivors + cells[failing & (failures == 0)].sum(axis=0)
        states[active] = survivors
    return states


def order_steps(states: np.ndarray, filters: str = FILTERS):
    """``(order, step, *MEASURES)`` for every order of the filters; states hold all, good and toxic documents."""
    everything = len(states) - 1
    places = range(len(filters))
    shapley = [0] * len(filters)
    for active in range(everything):
        done = active.bit_count()
        orders = factorial(done) * factorial(len(filters) - done - 1)
        for f in places:
            if not active >> f & 1:
                shapley[f] += orders * int(states[active, 0] - states[active | 1 << f, 0])
    for order in permutations(places):
        active = 0
        for step, f in enumerate(order, 1):
            after = active | 1 << f
            removed, good, toxic = (int(n) for n in states[active] - states[after])
            yield ("".join(filters[i] for i in order), step, int(states[after, 0]), removed,
                   int(states[0, 0] - states[1 << f, 0]) - removed,
                   int(states[everything ^ 1 << f, 0] - states[everything, 0]), good, toxic, shapley[f])
            active = after


def failure_masks(docs: DataFrame) -> DataFrame:
    """How many rows of ``docs`` have each ``(doc_id, part, mask)``, with the bits of all filters.

    The last filter fails where a smaller ``doc_id`` has the identical text.  Instead of comparing the copies of
    a text with each other, only its smallest ``doc_id`` is looked up, so many copies burden no task.
    """
    def describe(batches):
        schema = pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("digest", pa.binary()), ("mask", pa.int32())])
        yield from batched(((doc_id, source or "", hashlib.sha256((text or "").encode("utf-8", "replace")).digest(), failed_filters(text or ""))
                            for doc_id, source, text in rows(batches, "doc_id", "source", "text")), schema)

    found = checkpointed(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
                         .mapInArrow(describe, "doc_id long, part string, digest binary, mask int"))
    first = found.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    counted = found.groupBy("doc_id", "digest", "part", "mask").agg(F.count(F.lit(1)).alias("documents"))
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    return counted.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("mask") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("mask"), "documents")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters removes, for each ``source`` of the documents.

    Returns one row per ``part`` (the source; null: empty), ``filter_order`` and ``step`` with document
    counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, removed earlier),
    ``unique_fails`` (fail no other filter), ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and
    ``shapley`` (removed by its filter, summed over all orders).

    A null text is empty.  A row without ``doc_id`` repeats nobody's text and has no label; of
    several labels of a document, one that says good or toxic is enough.  No documents give no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    number = lambda mark: F.sum(F.col("documents") * F.coalesce(F.col(mark), F.lit(0)))
    cells = failure_masks(docs).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.sum("documents").alias("all"), number("good").alias("good"), number("toxic").alias("toxic"))
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "all", "good", "toxic")).alias("cells"))

    def walk(batches):
        def steps():
            for part, found in rows(batches, "part", "cells"):
                counts = np.zeros((1 << len(FILTERS), 3), np.int64)
                for cell in found:
                    counts[cell["mask"]] = cell["all"], cell["good"], cell["toxic"]
                for step in order_steps(subset_survivors(counts)):
                    yield part, *step
        yield from batched(steps(), pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                                               *((m, pa.int64()) for m in MEASURES)]))

    return parts.mapInArrow(walk, f"part string, filter_order string, step int, {', '.join(f'{m} long' for m in MEASURES)}")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interactions over all documents, by source."""
    return audit_filters(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
