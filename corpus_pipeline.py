"""From raw documents to token files for training, stage by stage.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; its result
is written and read again before the next stage, so a failure never repeats
finished stages.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm import decontamination, mixing, simhash, token_files, toxicity
from panelcast.llm.common import read, with_workers
from panelcast.session import run_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the classifier calls toxic."""
    with_workers(spark)
    return toxicity.drop_toxic(docs, read(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    with_workers(spark)
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that repeat passages of the benchmark."""
    with_workers(spark)
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut documents so that every source has its target weight."""
    return mixing.mixed_documents(docs)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token-id files and return where each document lies in them."""
    return token_files.token_files(with_workers(spark), docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
    ("token_files", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; the result of the last one."""
    docs, folder = read(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
