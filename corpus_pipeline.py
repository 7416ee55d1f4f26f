"""Turns raw documents into token ids for training, stage by stage.

Every stage takes (spark, docs, folder of the input tables) and works on all rows its
predecessor kept. Between stages the documents are written as Parquet and read again,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.corpus_jobs import KEEP_SCORE, encode_and_decode, held_out
from tableload.llm.decontaminate import without_benchmark_texts
from tableload.llm.near_duplicates import one_of_each_group
from tableload.llm.quality import score_quality, train_quality_model
from tableload.llm.secrets import redact_secrets
from tableload.sources.scratch import new_work_dir
from tableload.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = train_quality_model(docs, read_table(spark, base, "labels").where(~held_out()))
    score = "score_" + max(docs.columns, key=len)  # no column has this name
    return score_quality(docs, model, score).where(F.col(score) >= KEEP_SCORE).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each_group(docs, percent=80)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents without passages of benchmark items."""
    return without_benchmark_texts(docs, read_table(spark, base, "benchmark"))


def blank_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep every document, with credentials taken out of its text."""
    return redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The SentencePiece ids of every document."""
    return encode_and_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("benchmarks", drop_benchmark_texts),
    ("secrets", blank_secrets),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents under ``base``."""
    docs = read_table(spark, base, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
