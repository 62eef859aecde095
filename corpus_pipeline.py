"""Preparing a corpus for training: from raw documents to tokens, in five stages.

Each stage reads what the one before it kept, and its decisions take effect. Stages
return whole rows with all their columns, but for the last, which returns tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgauge.llm import bpe, decontaminate, exact_dedup, near_dedup, quality
from callgauge.llm.frames import unused_name, without_rows
from callgauge.llm.queries import fold, tokenizer_path
from callgauge.session import job_dir
from callgauge.sources.tables import read_table

#: Documents scoring below this are rejected.
LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents the quality classifier doesn't reject; it learns from the labels of four folds."""
    trees = quality.train(docs, read_table(spark, sf_dir, "labels").where(~fold().eqNullSafe(0)))
    score = unused_name(docs, "score")
    return quality.with_quality(docs, trees, score).where(F.col(score) >= LEAST_QUALITY).select(*docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    found = exact_dedup.exact_duplicates(docs)
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("keep_id")))
    return without_rows(docs, gone.select("doc_id", F.unhex("text_sha256").alias("digest")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts: the one with the smallest id."""
    return near_dedup.first_of_each(docs, length=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth quotes benchmark items."""
    marks = unused_name(docs, "marks")
    marked = decontaminate.with_contamination(docs, read_table(spark, sf_dir, "benchmark"), marks, 13)
    return marked.where(~decontaminate.is_contaminated(marks)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every remaining text, with the text they decode to."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data set; each result is written to the shared folder and read again."""
    folder = job_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
