"""The training-data jobs over a folder of tables: each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinehouse.llm.collocations import collocations
from dinehouse.llm.languages import label_languages, learn_languages
from dinehouse.llm.line_dedup import drop_recurring_lines
from dinehouse.llm.lexical_search import ranked_documents
from dinehouse.llm.licenses import license_notices
from dinehouse.llm.mixing import mixing_plan, with_places
from dinehouse.llm.near_duplicates import near_duplicates
from dinehouse.llm.packing import pack, token_pieces
from dinehouse.llm.quality import clean_lines
from dinehouse.llm.token_counts import token_counts
from dinehouse.llm.top_k import exact_top_k
from dinehouse.llm.vector_index import nearest_neighbours
from dinehouse.session import fresh_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), 2048)
    checked = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(checked, 2048)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weight takes, and its places in the training order."""
    mix = with_places(mixing_plan(table(spark, folder, "documents")))
    return mix.select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("places")).alias("taken"),
        F.array_min("positions").alias("first_position"), "places",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    counts = token_counts(
        table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"),
        fresh_dir(spark, "token-counts"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, and which one of it stays."""
    return near_duplicates(table(spark, folder, "documents"), percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has already."""
    cleaned = drop_recurring_lines(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "dropped_lines")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    quarter = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(4))
    model = learn_languages(docs.where(quarter != 2))
    return label_languages(docs, model).select(
        "doc_id", (quarter == 2).alias("held_out"), "lang_pred", "score", "spans"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it survives the cleaning of its lines."""
    return clean_lines(table(spark, folder, "documents")).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return exact_top_k(vectors.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
        (F.col("vec_id") % 50 == 0).alias("query"),
    ))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents: which one, where, and how its wording differs."""
    return license_notices(table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one, found through an index."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"),
        (F.col("vec_id") % 20 == 0).alias("query"),
    ))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations(table(spark, folder, "documents"))
