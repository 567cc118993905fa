"""Score documents by a unigram model over subwords, summed over all segmentations."""

from __future__ import annotations

import math
import os
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import checkpointed
from arpledger.llm.chunks import numbered_words, unpack
from arpledger.llm.text import read, rows, words

START = "▁"  # marks the beginning of a word in the vocabulary


@cache
def vocabulary(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


def piece_weights(counts: DataFrame, path: str) -> dict[str, float]:
    """Log probabilities of the vocabulary's pieces.

    Each piece weighs as often as the vocabulary's own segmentation uses it in the
    distinct words seen in training, half a use more so that none is impossible.
    Distinct words tell better than running text what new words look like.
    """
    def count(batches):
        model = vocabulary(path)
        total = np.zeros(model.vocab_size(), np.int64)
        for batch in batches:
            texts = [w.decode("utf-8", "replace") for w in batch.column("word").to_pylist()]
            np.add.at(total, np.fromiter((i for ids in model.encode(texts, num_threads=1) for i in ids), np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

    model = vocabulary(path)
    uses = np.full(model.vocab_size(), 0.5)
    for r in counts.filter("count > 0").mapInArrow(count, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n")).toLocalIterator():
        uses[r.piece] += r.n
    logs = np.log(uses / uses.sum()).tolist()
    usable = (i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i)))
    return {model.id_to_piece(i): logs[i] for i in usable}


def word_likelihood(word: str, weights: dict[str, float], longest: int) -> float:
    """Log of the summed probability of all segmentations, by the forward recursion.

    A character that is no piece itself is spelled by the pieces of its bytes.
    """
    text = START + word
    forward = [0.0]
    for end in range(1, len(text) + 1):
        paths = [forward[start] + weights[piece] for start in range(max(0, end - longest), end) if (piece := text[start:end]) in weights]
        if text[end - 1] not in weights:
            paths.append(forward[end - 1] + sum(weights[f"<0x{b:02X}>"] for b in text[end - 1].encode("utf-8", "replace")))
        top = max(paths)
        forward.append(top if len(paths) == 1 else top + math.log(sum(math.exp(p - top) for p in paths)))
    return forward[-1]


def score_documents(docs: DataFrame, training: Column, path: str) -> DataFrame:
    """Log10 probability of each whole text under a subword model learned from the ``training`` rows.

    A text is its lower-cased words and an end.  Words seen in training keep the share
    that is not set aside for new ones (as many as were seen once); that share goes to
    all words by the sum over their segmentations into pieces.  ``path`` names a vocabulary file
    that every executor can open.  Returns ``doc_id``, ``trained``, ``n_tokens`` (the end
    included), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (a word
    unigram with half a count added) and ``score``.  Null text counts as empty,
    repeated rows count each time, and an empty table gives an empty result.
    """
    texts, dictionary = numbered_words(docs, words, F.coalesce(training, F.lit(False)))
    counts = checkpointed(dictionary.groupBy("word").agg(F.sum("count").alias("count")))
    total, distinct, once = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1)),
                                       F.count(F.when(F.col("count") == 1, 1))).first()
    ends = texts.filter("flag").count()
    total, distinct = total + ends, distinct + (ends > 0)
    new_words = (once + 1) / (total + 2)
    weights = piece_weights(counts, path)
    longest = max(map(len, weights))
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # as large as the vocabulary

    def score_words(batches):
        for batch in batches:
            pieces = [word_likelihood(w.decode("utf-8", "replace"), shared.value, longest) for w in batch.column("word").to_pylist()]
            with np.errstate(divide="ignore"):
                seen = np.log(batch.column("count").to_numpy() * (1 - new_words) / max(1, total))
            yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("count"), pa.array(np.logaddexp(seen, np.array(pieces) + math.log(new_words)))],
                                             ["scored", "seen", "log_likelihood"])

    scored = counts.mapInArrow(score_words, "scored binary, seen long, log_likelihood double")
    known = dictionary.join(scored, F.col("word") == F.col("scored")).select("chunk", "number", "seen", "log_likelihood")
    end = math.log((1 - new_words) * (ends + 0.5) / (total + 1))
    base_total = math.log10(total + 0.5 * (distinct + 1))

    def add_up(texts: pa.Table, known: pa.Table) -> pa.Table:
        number = known.column("number").to_numpy()
        seen, likelihood = np.zeros(len(number), np.int64), np.zeros(len(number))
        seen[number], likelihood[number] = known.column("seen").to_numpy(), known.column("log_likelihood").to_numpy()
        base = np.log10(seen + 0.5)
        out = []
        for doc_id, trained, packed in rows([texts], "doc_id", "flag", "numbers"):
            own = unpack(packed)
            n = len(own) + 1
            out.append((doc_id, trained, n, int((seen[own] > 0).sum()) + (ends > 0), total,
                        float(base[own].sum()) + math.log10(ends + 0.5) - n * base_total, (float(likelihood[own].sum()) + end) / math.log(10)))
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), result, strict=True)], schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("trained", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
    # A chunk of empty texts has no words, but its texts must come through.
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        add_up, "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, learning from four fifths of them by a checksum of their id."""
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    found = score_documents(read(spark, data_dir, "documents"), learned, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return found.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
