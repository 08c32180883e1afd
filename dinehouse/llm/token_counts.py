"""Counts tokens once per distinct text, remembering counts between runs.

A count depends on the text's bytes and on the tokenizer, so both digests key
a stored table of counts.  Texts that the table knows aren't encoded again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinehouse.llm.tokens import load_encoder

CACHE = "tokenizer string, content binary, n_tokens long"


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Returns ``doc_id, n_bytes, n_tokens`` for every row of `docs`.

    `cache` is a folder of counts by content and tokenizer digest; it may be
    missing, and the texts it lacks are encoded, each distinct one once, and
    appended.  A null text counts as empty, with 0 tokens; no special tokens
    are added.  Two runs may append to one folder at a time: a count stored
    twice does no harm.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("content"), text.alias("text"),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            counts = [len(encoder.ids(x.as_py())) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([version] * len(counts), pa.string()), batch["content"],
                 pa.array(counts, pa.int64())],
                ["tokenizer", "content", "n_tokens"],
            )

    distinct = keyed.select("content", "text").dropDuplicates(["content"])
    known = stored_counts(spark, cache, version)
    misses = distinct if known is None else distinct.join(known, "content", "left_anti")
    misses.mapInArrow(count, CACHE).write.mode("append").parquet(cache)
    known = stored_counts(spark, cache, version)
    return keyed.drop("text").join(known, "content").select("doc_id", "n_bytes", "n_tokens")


def stored_counts(spark: SparkSession, cache: str, version: str) -> DataFrame | None:
    """``content, n_tokens`` of one tokenizer version; None without a cache."""
    try:
        table = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    own = table.where(F.col("tokenizer") == version)
    return own.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
