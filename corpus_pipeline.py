"""The training-corpus pipeline: from raw documents to packed token sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept. The first stage numbers the rows; the number travels with them, so
that rows count one by one even if they repeat or lack a ``doc_id``. ``run`` writes every stage as Parquet in the shared checkpoint
folder and reads it back as the next one's input, so a lost executor costs one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm import language_id, near_dups, packing, quality_rules, substring_dedup
from cellscope.sources.storage import scratch_path
from cellscope.sources.tables import read_table


#: The number that the first stage gives each row.
ROW = "_row"


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages; texts without a
    letter and those that the calibrated model rejects go. Numbers the rows."""
    model = language_id.train_language_model(docs)
    found = language_id.identify_language(docs, model).where("accepted")
    return found.select(*docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the length and repetition limits and the learned rules."""
    judged = quality_rules.judge_quality(docs, read_table(spark, tables_dir, "labels"), key=ROW)
    return docs.join(judged.where("not kept").select(ROW), ROW, "left_anti").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, repeated rows among them."""
    groups = near_dups.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    copies = groups.where("not kept").select(F.col("doc_id").alias(ROW))
    return docs.join(copies, ROW, "left_anti").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share; those left without a word go."""
    cleaned = substring_dedup.remove_repeats(docs).where("n_words > n_removed")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
