"""Nearest-vector search by cosine similarity and the text-embedding step.

Exact search compares every query with every corpus vector, but never as rows of
pairs: both sides are cut into blocks of at most ``block_rows`` vectors, each
(query block, corpus block) pair meets in one cogrouped task that multiplies the two
blocks with numpy and keeps each query's best match, and a final aggregate keeps the
best per query across blocks. Task memory is bounded by the block size whatever the
table sizes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table

BEST_SCHEMA = "query_id long, match_id long, similarity double"


def _best_in_block(queries: pd.DataFrame, corpus: pd.DataFrame) -> pd.DataFrame:
    if queries.empty or corpus.empty:
        return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "match_id": pd.Series(dtype="int64"),
                             "similarity": pd.Series(dtype="float64")})
    corpus = corpus.sort_values("id")
    q = np.stack(queries["vec"].to_numpy()).astype(np.float64)
    c = np.stack(corpus["vec"].to_numpy()).astype(np.float64)
    q /= np.linalg.norm(q, axis=1, keepdims=True)
    c /= np.linalg.norm(c, axis=1, keepdims=True)
    best = (q @ c.T).argmax(axis=1)
    # The winning pair's similarity is recomputed row by row so that it does not depend
    # on how the matrix product was blocked.
    return pd.DataFrame({"query_id": queries["id"].to_numpy(dtype="int64"),
                         "match_id": corpus["id"].to_numpy(dtype="int64")[best],
                         "similarity": np.einsum("ij,ij->i", q, c[best])})


def _nonzero(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    norm = F.aggregate(F.col(vec_col), F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return df.select(F.col(id_col).alias("id"), F.col(vec_col).alias("vec")).where(F.col("vec").isNotNull() & (norm > 0))


def nearest_by_cosine(queries: DataFrame, corpus: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding",
                      block_rows: int = 2048) -> DataFrame:
    """For each query vector, the corpus vector with the highest cosine similarity
    (ties: smallest id). Zero-length vectors take no part."""
    q, c = _nonzero(queries, id_col, vec_col), _nonzero(corpus, id_col, vec_col)
    q_blocks = max(1, -(-q.count() // block_rows))
    c_blocks = max(1, -(-c.count() // block_rows))
    q_rep = (q.withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(q_blocks)))
             .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(c_blocks - 1)).cast("array<long>"))))
    c_rep = (c.withColumn("cb", F.pmod(F.xxhash64("id"), F.lit(c_blocks)))
             .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(q_blocks - 1)).cast("array<long>"))))
    per_block = (q_rep.groupBy("qb", "cb").cogroup(c_rep.groupBy("qb", "cb"))
                 .applyInPandas(lambda a, b: _best_in_block(a, b), BEST_SCHEMA))
    best = per_block.groupBy("query_id").agg(
        F.max_by(F.struct("match_id", "similarity"), F.struct(F.col("similarity"), -F.col("match_id"))).alias("b"))
    return best.select("query_id", "b.match_id", "b.similarity")


def vector_search(spark: SparkSession, base: str) -> DataFrame:
    """Queries are the embeddings labelled 0; the corpus is every other row."""
    e = read_table(spark, base, "embeddings")
    return nearest_by_cosine(e.where(F.col("label") == 0), e.where(~F.col("label").eqNullSafe(F.lit(0))))


VECTOR_SEARCH_SQL = """
WITH v AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL AND list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) > 0),
p AS (SELECT q.vec_id AS query_id, c.vec_id AS match_id,
             list_dot_product(q.e, c.e) / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(c.e, c.e))) AS similarity
      FROM v q JOIN v c ON q.label = 0 AND (c.label IS NULL OR c.label <> 0))
SELECT query_id, arg_max(match_id, (similarity, -match_id)) AS match_id, max(similarity) AS similarity
FROM p GROUP BY query_id
"""


def hashed_embedding(docs: DataFrame, text_col: str = "text", dim: int = 64) -> DataFrame:
    """Offline stand-in text encoder: hashed term counts (Spark ML ``HashingTF``) over the
    whole text, L2-normalised, as ``array<float>``. Lexical, not semantic."""
    from pyspark.ml.feature import HashingTF, Normalizer
    from pyspark.ml.functions import vector_to_array
    from .search import terms_of
    with_terms = docs.withColumn("_terms", terms_of(F.coalesce(F.col(text_col), F.lit(""))))
    tf = HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=dim).transform(with_terms)
    unit = Normalizer(inputCol="_tf", outputCol="_unit", p=2.0).transform(tf)
    return unit.withColumn("embedding", vector_to_array("_unit", "float32")).drop("_terms", "_tf", "_unit")


def encode_with(docs: DataFrame, encoder, dim: int, text_col: str = "text") -> DataFrame:
    """Embed texts with a caller's batch encoder (a function from a list of texts to an
    (n, dim) array), run per Arrow batch with ``mapInPandas``."""
    out_schema = docs.schema.simpleString()[len("struct<"):-1] + ",embedding:array<float>"

    def run(batches):
        for pdf in batches:
            vecs = encoder(pdf[text_col].fillna("").tolist())
            pdf["embedding"] = [np.asarray(v, dtype=np.float32) for v in vecs]
            yield pdf
    return docs.mapInPandas(run, out_schema)


def embed_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every document with an embedding of its whole text."""
    return hashed_embedding(read_table(spark, base, "documents").select("doc_id", "text"))


QUERIES = ["vector_search", "embed_texts"]
