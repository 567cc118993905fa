"""Prepare a training corpus: drop toxic documents, repeated lines and near copies, then pack the rest."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpledger.config import job_dir
from arpledger.llm import line_dedup, near_dedup, packing, toxicity
from arpledger.llm.text import read


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, calls toxic for their language."""
    found = toxicity.find_toxic(docs, read(spark, sf_dir, "labels").filter(~toxicity.held_out()))
    toxic = found.filter("toxic").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents left without any text by that."""
    found = line_dedup.drop_repeated_lines(docs)
    return found.filter("n_dropped = 0 or text != ''").withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    dropped = near_dedup.near_duplicates(docs).filter("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [("toxicity", keep_civil), ("line dedup", keep_first_lines), ("near dedup", keep_one_copy), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written before the next begins."""
    docs, folder = read(spark, sf_dir, "documents"), job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
