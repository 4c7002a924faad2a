import math
import os
import re

import pytest

import numpy as np
import pandas as pd
import regex
from pyspark.sql import functions as F

from contrail.plans import documents, partitions, search, vectors


def _bm25_by_hand(docs, query, keep=None, k=10):
    terms = [[t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text or "")] for text in docs.text]
    n, avgdl = len(terms), sum(map(len, terms)) / len(terms)
    q = search.query_terms(query)
    df = {t: sum(1 for ts in terms if t in ts) for t in q}
    out = []
    for doc_id, ts, ok in zip(docs.doc_id, terms, keep if keep is not None else [True] * n):
        if not ok:
            continue
        s, hit = 0.0, False
        for t in q:
            f = ts.count(t)
            if f:
                hit = True
                idf = math.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5))
                s += idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(ts) / avgdl))
        if hit:
            out.append((s, doc_id))
    out.sort(key=lambda x: (-x[0], x[1]))
    return out[:k]


def test_bm25_matches_a_direct_computation(spark, sf):
    docs = pd.read_parquet(f"{sf}/documents.parquet")
    want = _bm25_by_hand(docs, "flight booking delay")
    got = search.search_match_bm25(spark, sf).orderBy("rank_no").collect()
    assert [r.doc_id for r in got] == [d for _, d in want]
    assert all(abs(r.score - s) < 1e-9 for r, (s, _) in zip(got, want))


def test_bool_filters_restrict_but_do_not_score(spark, sf):
    docs = pd.read_parquet(f"{sf}/documents.parquet")
    keep = [(lang == "en") and 100 <= nc <= 5000 for lang, nc in zip(docs.lang, docs.n_chars)]
    want = _bm25_by_hand(docs, "flight booking", keep)
    got = search.search_bool_filtered(spark, sf).orderBy("rank_no").collect()
    assert [r.doc_id for r in got] == [d for _, d in want]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_vector_search_matches_brute_force(spark, data_root, tables):
    sf = os.path.join(data_root, tables)
    e = pd.read_parquet(f"{sf}/embeddings.parquet")
    e = e[e.embedding.notna()].reset_index(drop=True)
    vec = np.stack(e.embedding.to_numpy()).astype(np.float64)
    norms = np.linalg.norm(vec, axis=1)
    q_idx = np.where((e.label == 0) & (norms > 0))[0]
    c_idx = np.where((e.label != 0) & (norms > 0))[0]
    got = {r.query_id: (r.match_id, r.similarity) for r in vectors.vector_search(spark, sf).collect()}
    assert len(got) == len(q_idx)
    for i in q_idx:
        sims = vec[c_idx] @ vec[i] / (norms[c_idx] * norms[i])
        best = sims.max()
        ties = e.vec_id.to_numpy()[c_idx][np.isclose(sims, best, rtol=0, atol=1e-12)]
        m, s = got[int(e.vec_id[i])]
        assert m == ties.min() and abs(s - best) < 1e-9


def test_vector_search_small_blocks_give_the_same_answer(spark, sf):
    e = spark.read.parquet(f"{sf}/embeddings.parquet")
    q, c = e.where("label = 0"), e.where("label <> 0")
    assert sorted(vectors.nearest_by_cosine(q, c, block_rows=37).collect()) == sorted(
        vectors.nearest_by_cosine(q, c, block_rows=100000).collect())


def test_text_chunks_match_python_split(spark, sf):
    docs = pd.read_parquet(f"{sf}/documents.parquet")
    want = set()
    ws = "".join(chr(c) for c in range(0x110000) if regex.match(r"\p{White_Space}", chr(c)))
    for d in docs.itertuples():
        for i, piece in enumerate((d.text or "").split(";")):
            p = piece.strip(ws)
            if p:
                want.add((d.doc_id, i, p, d.source))
    got = {tuple(r) for r in documents.text_chunks(spark, sf).collect()}
    assert got == want


def test_embeddings_cover_every_document(spark, sf):
    out = vectors.embed_texts(spark, sf)
    rows = out.collect()
    assert len(rows) == spark.read.parquet(f"{sf}/documents.parquet").count()
    assert all(len(r.embedding) == 64 for r in rows)


def test_month_read_touches_one_folder(spark, sf, scratch):
    path = f"{scratch}/by_month"
    partitions.store_by_month(spark.read.parquet(f"{sf}/booking.parquet"), path)
    df = partitions.read_month(spark, path, "2025-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(label#\d+\), \(label#\d+ = 2025-06\)\]", plan)


def test_hash_lookup_reads_one_bucket(spark, sf, scratch):
    path = f"{scratch}/by_hash"
    b = spark.read.parquet(f"{sf}/booking.parquet")
    from contrail.sources.storage import hash_bucket, write_partitioned
    write_partitioned(b.withColumn("bucket", hash_bucket("client_id", 4)), path, "bucket")
    one = partitions.client_from_buckets(spark, path, 1)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[isnotnull\(bucket#\d+\), \(bucket#\d+ = \d\)\]", plan)
    assert one.count() == b.where("client_id = 1").count()


def test_shard_filter_reads_one_shard(spark, sf, scratch):
    from contrail.sources.storage import union_shards
    shards = partitions.store_shards(spark.read.parquet(f"{sf}/booking.parquet"), f"{scratch}/shards", split=500)
    view = union_shards(spark, shards, partitions.BOOKING_DDL).where(F.col("client_id") == 1)
    plan = view._jdf.queryExecution().executedPlan().toString()
    assert "shard_a" in plan and "shard_b" not in plan
