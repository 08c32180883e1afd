"""Turns a folder of documents into packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinehouse.llm.languages import UNKNOWN, label_languages, learn_languages
from dinehouse.llm.line_dedup import drop_recurring_lines
from dinehouse.llm.mixing import training_order
from dinehouse.llm.near_duplicates import distinct_documents
from dinehouse.llm.packing import packed_documents
from dinehouse.llm.queries import tokenizer
from dinehouse.llm.text import WORD
from dinehouse.session import stored

#: A document whose main language has less of its letters is a mixture, not a text.
LEAST_SHARE = 0.5
#: Documents that share so many percent of their shingles are near duplicates.
NEAR_PERCENT = 80
#: The column that carries the training order from mixing to packing.
TIME = "training_time"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mainly in one language, learned from the labelled ones."""
    labels = label_languages(docs, learn_languages(docs))
    rejected = stored(
        labels.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < LEAST_SHARE))
        .select(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).distinct(), "rejected",
    )
    same = docs["doc_id"].eqNullSafe(rejected["d"]) & (F.xxhash64(docs["text"]) == rejected["k"])
    return docs.join(rejected, same, "left_anti")


def without_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that an earlier one has; those with nothing else go."""
    cleaned = drop_recurring_lines(docs).where((F.col("dropped_lines") == 0) | F.col("text").rlike(WORD))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return distinct_documents(docs, NEAR_PERCENT)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to their source's share, in training order."""
    return training_order(docs, position=TIME)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048, numbered in training order."""
    return packed_documents(docs, tokenizer("word_bpe_49k.json"), 2048, order=TIME)


STAGES = [
    ("language", known_language),
    ("lines", without_recurring_lines),
    ("near duplicates", one_of_each_group),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents; each reads what the last one stored."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
