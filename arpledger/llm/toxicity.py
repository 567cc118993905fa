"""Convolutional text classifier for toxic documents, trained in numpy."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.text import plain_words, read

ROWS, SIZE = 1 << 17, 16  # hashed embedding table
WIDTHS, FILTERS = (1, 2, 3), 8
PARTS = sum(WIDTHS)  # one projection for each place in each width's window
PAD = max(WIDTHS)
STEMS = range(4, 9)  # a word is the sum of itself and its beginnings of these lengths


def word_rows(word: bytes) -> list[int]:
    """Rows of the hashed embedding table that a word adds up: itself and its beginnings."""
    found = [zlib.crc32(word) % ROWS]
    found += [zlib.crc32(word[:n], 1) % ROWS for n in STEMS if n <= len(word)]
    return found + [ROWS] * (1 + len(STEMS) - len(found))  # the last row stays zero


class Words:
    """Numbers words as they come and keeps their embedding rows; number 0 is padding."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.rows: list[list[int]] = [[ROWS] * (1 + len(STEMS))]

    def __call__(self, text: str | None) -> np.ndarray:
        numbers, out = self.numbers, []
        for word in plain_words(text):
            number = numbers.get(word)
            if number is None:
                number = numbers[word] = len(self.rows)
                self.rows.append(word_rows(word))
            out.append(number)
        return np.array(out + [0] * PAD, np.int32)


class Model:
    """Embeddings, filters of several widths, max pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.table = np.vstack([rng.normal(0, 0.1, (ROWS, SIZE)), np.zeros((1, SIZE))]).astype(np.float32)
        self.filters = rng.normal(0, 0.3, (SIZE, PARTS * FILTERS)).astype(np.float32)
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32)
        self.shift = np.zeros(1, np.float32)

    def project(self, rows: np.ndarray) -> np.ndarray:
        return self.table[rows].sum(axis=1) @ self.filters

    @staticmethod
    def windows(projected: np.ndarray) -> list[np.ndarray]:
        """Response of each width's filters at every start that leaves room for the widest."""
        n, part, out = len(projected) - PAD + 1, 0, []
        for width in WIDTHS:
            total = projected[:n, part * FILTERS:(part + 1) * FILTERS]
            for i in range(1, width):
                total = total + projected[i:n + i, (part + i) * FILTERS:(part + i + 1) * FILTERS]
            out.append(total)
            part += width
        return out

    def logit(self, projected: np.ndarray) -> float:
        pooled = np.concatenate([w.max(axis=0) for w in self.windows(projected)]) + self.bias
        return float(np.maximum(pooled, 0) @ self.output + self.shift[0])


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def train(texts: list[str], labels: np.ndarray, updates: int = 1600, batch: int = 16, rate: float = 0.05) -> Model:
    """Fit a model by AdaGrad in about ``updates`` steps, 2 to 60 passes over the texts.

    Each filter learns from the window it responded to most.
    """
    model, words, rng = Model(), Words(), np.random.default_rng(0)
    tokens = [words(t) for t in texts]
    rows = np.array(words.rows, np.int32)
    parts = [model.table, model.filters, model.bias, model.output, model.shift]
    squares = [np.full(p.shape, 1e-3, np.float32) for p in parts]
    places = np.cumsum([0, *WIDTHS])
    for _ in range(min(60, max(2, round(updates * batch / len(texts))))):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            numbers, inverse = np.unique(np.concatenate([tokens[i] for i in chosen]), return_inverse=True)
            vectors = model.table[rows[numbers]].sum(axis=1)
            projected = vectors @ model.filters
            gradients = [np.zeros_like(vectors), *(np.zeros_like(p) for p in parts[1:])]
            start = 0
            for i in chosen:
                own = inverse[start:start + len(tokens[i])]
                start += len(own)
                found = model.windows(projected[own])
                best = np.concatenate([w.argmax(axis=0) for w in found])
                pooled = np.concatenate([w.max(axis=0) for w in found]) + model.bias
                active = np.maximum(pooled, 0)
                error = (sigmoid(active @ model.output + model.shift[0]) - labels[i]) / len(chosen)
                gradients[3] += error * active
                gradients[4] += error
                back = error * model.output * (pooled > 0)
                gradients[2] += back
                for w, width in enumerate(WIDTHS):
                    which = slice(w * FILTERS, (w + 1) * FILTERS)
                    for j in range(width):
                        columns = slice((places[w] + j) * FILTERS, (places[w] + j + 1) * FILTERS)
                        word = own[best[which] + j]
                        gradients[1][:, columns] += vectors[word].T * back[which]
                        np.add.at(gradients[0], word, (model.filters[:, columns] * back[which]).T)
            for p, s, g in zip(parts[1:], squares[1:], gradients[1:], strict=True):
                s += g * g
                p -= rate * g / np.sqrt(s)
            used = np.flatnonzero(gradients[0].any(axis=1))
            spots = rows[numbers[used]].ravel()
            spread = np.repeat(gradients[0][used], rows.shape[1], axis=0)
            unique, back_to = np.unique(spots, return_inverse=True)
            total = np.zeros((len(unique), SIZE), np.float32)
            np.add.at(total, back_to, spread)
            total[unique == ROWS] = 0
            squares[0][unique] += total * total
            model.table[unique] -= rate * total / np.sqrt(squares[0][unique])
    return model


def calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> float:
    """The threshold with the best F1, in the middle of the gap it falls into; 0.5 without both labels.

    Each score counts ``weights`` times, once if there are none.
    """
    if len(set(labels)) < 2:
        return 0.5
    weights = np.ones(len(scores)) if weights is None else weights
    levels, at = np.unique(-scores, return_inverse=True)
    hits, flagged = np.cumsum(np.bincount(at, weights * labels)), np.cumsum(np.bincount(at, weights))
    last = int((2 * hits / (flagged + hits[-1])).argmax())
    low, high = -float(levels[last + 1]) if last + 1 < len(levels) else 0.0, -float(levels[last])
    return 0.5 if low < 0.5 <= high else (low + high) / 2


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> tuple[Model, DataFrame, dict[tuple[str | None, int], int]]:
    """Train on a bounded sample of labelled documents.

    About ``max_rows`` labelled rows are trained on, half of them of each label where there
    are enough and at most four fifths of a label, taken by a hash of their id.  The share of
    toxic rows is set back to that of all labelled rows in the output's offset.  Returns the
    model, the labels that it has not seen, and how many rows each ``(lang, toxic)`` has.
    """
    # Labels grow with the documents, so they are merged with the ids; no text is shuffled.
    labels = labels.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang")).join(labels.hint("merge"), "doc_id")
    totals = {(r.lang, r.toxic): r["count"] for r in known.groupBy("lang", "toxic").count().collect()}  # two rows a language at most
    if not totals:
        return Model(), labels, {}
    counts = Counter()
    for (_, label), n in totals.items():
        counts[label] += n
    # A threshold on the hash, so that only rows of the sample ever reach the driver.
    chance = F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_000))
    wanted = F.coalesce(*(F.when(F.col("toxic") == label, F.lit(min(0.8, max_rows / 2 / n) * 1_000_000)) for label, n in counts.items()))
    unseen = labels.filter(chance >= wanted)
    # About ``max_rows`` ids: small enough to send to the texts.
    chosen = F.broadcast(labels.filter(chance < wanted))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"], ignore_index=True)
    if sample.empty:
        return Model(), unseen, totals
    texts, marks = sample["text"].tolist(), sample["toxic"].to_numpy(np.float32)
    if len(set(marks)) < 2:
        model = Model()
        model.output[:], model.shift[:] = 0, 4 if marks[0] else -4
        return model, labels.limit(0), totals
    model = train(texts, marks)
    model.shift += np.log(counts[1] / counts[0]) - np.log(marks.sum() / (len(marks) - marks.sum()))
    return model, unseen, totals


def best_thresholds(scores: DataFrame, labels: DataFrame, totals: dict[tuple[str | None, int], int]) -> dict[str, float]:
    """The threshold with the best F1 of each language, from the scores of all documents with ``labels``.

    ``totals`` has the rows by language and label that the rows here stand for; training takes
    more of one label than of the other, which would shift the threshold.
    """
    inside = F.greatest(F.lit(1e-12), F.least(F.lit(1 - 1e-12), "score"))
    level = F.rint(F.log(inside / (1 - inside)) * 50).cast("long")
    found = scores.filter("lang is not null").join(labels.hint("merge"), "doc_id").groupBy("lang", "toxic", level.alias("level")).count()
    by_lang = defaultdict(list)
    for r in found.collect():  # some thousand levels a language at most
        by_lang[r.lang].append((r.level, r.toxic, r["count"]))
    thresholds = {}
    for lang, rows in by_lang.items():
        levels, marks, weights = np.array(rows).T
        seen = np.bincount(marks, weights, 2)
        share = np.array([totals[lang, label] / seen[label] if seen[label] else 0 for label in (0, 1)])
        thresholds[lang] = calibrate(sigmoid(levels / 50), marks, weights * share[marks])
    return thresholds


def find_toxic(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> DataFrame:
    """Learn from ``labels`` (``doc_id``, ``toxic``) and flag all of ``docs``, each text read once for its score.

    Returns what :func:`flag_toxic` does.
    """
    model, unseen, totals = learn(docs, labels, max_rows)
    scores = checkpointed(score_documents(docs, model))
    return flagged(scores, best_thresholds(scores, unseen, totals))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> tuple[Model, dict[str, float]]:
    """A model and its thresholds by language, to flag other documents with."""
    model, unseen, totals = learn(docs, labels, max_rows)
    return model, best_thresholds(score_documents(docs, model), unseen, totals)


def score_texts(model: Model, texts: list[str | None], words: Words | None = None, cache: dict | None = None) -> list[float]:
    """Probability of each whole text to be toxic."""
    words, cache = words or Words(), {} if cache is None else cache
    out = []
    for text in texts:
        numbers = words(text)
        held = cache.get("projected", np.empty((0, PARTS * FILTERS), np.float32))
        if cache.get("used", 0) < len(words.rows):
            used = cache.get("used", 0)
            if len(held) < len(words.rows):
                held = np.concatenate([held, np.empty((len(words.rows) + 10_000, held.shape[1]), np.float32)])
            held[used:len(words.rows)] = model.project(np.array(words.rows[used:], np.int32))
            cache |= {"projected": held, "used": len(words.rows)}
        out.append(float(sigmoid(model.logit(held[numbers]))))
    return out


def scored(batches, model: Model):
    """Each Arrow batch with the scores of its ``text``."""
    words, cache = Words(), {}
    for batch in batches:
        scores = []
        texts = batch.column("text").to_pylist()
        for start in range(0, len(texts), 64):
            if len(words.rows) > 200_000:
                words, cache = Words(), {}
            scores += score_texts(model, texts[start:start + 64], words, cache)
        yield batch, np.array(scores, np.float64)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang`` and ``score`` of each whole text; null text is scored as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, scores in scored(batches, shared.value):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(scores)], ["doc_id", "lang", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string")).mapInArrow(
        score, "doc_id long, lang string, score double")


def flagged(scores: DataFrame, thresholds: dict[str, float]) -> DataFrame:
    limit = F.lit(0.5)
    if thresholds:
        limit = F.coalesce(F.try_element_at(F.create_map(*(F.lit(x) for item in thresholds.items() for x in item)), "lang"), limit)
    return scores.select("doc_id", "score", (F.col("score") >= limit).alias("toxic"))


def flag_toxic(docs: DataFrame, model: Model, thresholds: dict[str, float]) -> DataFrame:
    """Score whole texts and compare them with the threshold of their language (0.5 if unknown).

    Returns ``doc_id``, ``score`` and ``toxic``, one row per row of ``docs``; the score itself
    knows nothing of the language.
    """
    return flagged(score_documents(docs, model), thresholds)


def held_out() -> Column:
    """Whether a document's label is kept for testing, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones that are not held out."""
    found = find_toxic(read(spark, data_dir, "documents"), read(spark, data_dir, "labels").filter(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic")
