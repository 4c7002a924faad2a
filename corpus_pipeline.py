"""A training corpus from raw documents: keep good text, one of each group of near copies
and nothing of the benchmark, blank out secrets, and encode the rest as token ids.

Each stage takes (spark, docs, base_dir) and returns a DataFrame. ``run`` stores each
result as Parquet and hands it to the next stage. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.common import stored
from contrail.llm.leaks import find_leaks
from contrail.llm.ranking import CUT, docs_with_quality, held_out
from contrail.llm.secrets import redact_secrets
from contrail.llm.simhash import drop_near_duplicates
from contrail.llm.tokens import encode_texts
from contrail.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality ranking puts above its cut. The other rows go."""
    row = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    return docs_with_quality(row, read_table(spark, base_dir, "labels"), ~held_out("id")).where(F.col("quality_score") >= CUT).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return drop_near_duplicates(docs, shingle=3, max_bits=3)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark. The other rows go."""
    row = docs.select("text", F.struct(*docs.columns).alias("row"))
    return find_leaks(row, read_table(spark, base_dir, "benchmark")).where("leak.n_hit = 0").select("row.*")


def no_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    redacted = redact_secrets(docs)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else redacted


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents as token ids, with their number."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(docs.select("doc_id", "lang", "source", "text"), path)
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("benchmark", no_benchmark_text),
    ("secrets", no_secrets),
    ("tokens", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The token ids of the documents that pass all stages."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), f"corpus_{name}")
    return docs
