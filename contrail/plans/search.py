"""Full-text search ranked by BM25 (k1 = 1.2, b = 0.75; Robertson and Zaragoza, 2009).

Terms are maximal runs of Unicode letters or digits, lower-cased, with no stemming or
stop words. Corpus statistics (N, mean length, document frequency of each query
term) come from one global aggregate over every document; filter clauses restrict
the ranked set but never the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.ranking import top_k
from ..session import materialise
from ..sources.tables import read_table

TERM_PATTERN = r"[\p{L}\p{N}]+"
K1, B = 1.2, 0.75


def query_terms(query: str) -> list[str]:
    """Distinct lower-cased terms of a query, in first-seen order."""
    import regex
    seen = []
    for t in regex.findall(r"[\p{L}\p{N}]+", query):
        t = t.lower()
        if t not in seen:
            seen.append(t)
    return seen


def terms_of(text) -> F.Column:
    """The text's terms, lower-cased, in order (the whole text, however long)."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), lambda t: F.lower(t))


def term_frequencies(docs: DataFrame, terms: list[str], text_col: str = "text", keep: list[str] = ()) -> DataFrame:
    """Per document: its length in terms and the count of each query term (a missing
    text has no terms)."""
    def equals(term):
        return lambda x: x == F.lit(term)
    with_terms = docs.select("doc_id", *keep, terms_of(F.coalesce(F.col(text_col), F.lit(""))).alias("_t"))
    return with_terms.select("doc_id", *keep, F.size("_t").alias("dl"),
                             *[F.size(F.filter("_t", equals(q))).alias(f"tf_{i}") for i, q in enumerate(terms)])


def bm25(per_doc: DataFrame, terms: list[str]) -> DataFrame:
    """Score documents that contain at least one query term."""
    stats = per_doc.agg(F.struct(F.count(F.lit(1)).alias("n"), F.avg("dl").alias("avgdl"),
                                 *[F.count_if(F.col(f"tf_{i}") > 0).alias(f"df_{i}") for i in range(len(terms))]
                                 )).scalar()
    score = F.lit(0.0)
    for i in range(len(terms)):
        tf, df = F.col(f"tf_{i}"), stats[f"df_{i}"]
        idf = F.log(F.lit(1.0) + (stats["n"] - df + F.lit(0.5)) / (df + F.lit(0.5)))
        norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / stats["avgdl"])
        score = score + F.when(tf > 0, idf * tf * F.lit(K1 + 1) / norm).otherwise(F.lit(0.0))
    matched = F.lit(False)
    for i in range(len(terms)):
        matched = matched | (F.col(f"tf_{i}") > 0)
    return per_doc.where(matched).withColumn("score", score)


def _materialised(df: DataFrame) -> DataFrame:
    """Per-document counts are read twice (statistics, then scoring); they are written
    once to the shared folder instead of extracting terms from every text twice."""
    return materialise(df, "bm25_term_counts")


def search_match(docs: DataFrame, query: str, k: int = 10) -> DataFrame:
    terms = query_terms(query)
    scored = bm25(_materialised(term_frequencies(docs, terms)), terms)
    return top_k(scored, [F.col("score").desc(), F.col("doc_id")], k).select("rank_no", "doc_id", "score")


def search_bool(docs: DataFrame, must: str, filters: F.Column, k: int = 10) -> DataFrame:
    """``must`` scores against whole-corpus statistics; ``filters`` only restrict."""
    terms = query_terms(must)
    per_doc = _materialised(term_frequencies(docs.withColumn("_pass", filters), terms, keep=["_pass"]))
    scored = bm25(per_doc, terms).where(F.coalesce("_pass", F.lit(False)))
    return top_k(scored, [F.col("score").desc(), F.col("doc_id")], k).select("rank_no", "doc_id", "score")


def search_match_bm25(spark: SparkSession, base: str, query: str = "flight booking delay", k: int = 10) -> DataFrame:
    """The best ``k`` documents for a text query by BM25."""
    return search_match(read_table(spark, base, "documents"), query, k)


def search_bool_filtered(spark: SparkSession, base: str, query: str = "flight booking") -> DataFrame:
    """BM25 search restricted to English documents of 100 to 5000 characters."""
    filters = (F.col("lang") == "en") & F.col("n_chars").between(100, 5000)
    return search_bool(read_table(spark, base, "documents"), query, filters)


QUERIES = ["search_match_bm25", "search_bool_filtered"]


def _bm25_sql(terms: list[str], where: str = "TRUE") -> str:
    tf = ", ".join(f"len(list_filter(t, lambda x: x = '{q}')) AS tf{i}" for i, q in enumerate(terms))
    df = ", ".join(f"count_if(tf{i} > 0) AS df{i}" for i in range(len(terms)))
    score = " + ".join(
        f"CASE WHEN tf{i} > 0 THEN ln(1 + (n - df{i} + 0.5) / (df{i} + 0.5)) * tf{i} * 2.2 "
        f"/ (tf{i} + 1.2 * (0.25 + 0.75 * dl / avgdl)) ELSE 0 END" for i in range(len(terms)))
    hit = " OR ".join(f"tf{i} > 0" for i in range(len(terms)))
    return f"""
WITH d AS (SELECT doc_id, lang, n_chars,
                  list_transform(regexp_extract_all(coalesce(text, ''), '[\\pL\\pN]+'), lambda x: lower(x)) AS t FROM documents),
c AS (SELECT doc_id, lang, n_chars, len(t) AS dl, {tf} FROM d),
st AS (SELECT count(*) AS n, avg(dl) AS avgdl, {df} FROM c),
sc AS (SELECT doc_id, {score} AS score FROM c, st WHERE ({hit}) AND ({where}))
SELECT CAST(row_number() OVER (ORDER BY score DESC, doc_id) AS INTEGER) AS rank_no, doc_id, score FROM sc
ORDER BY score DESC, doc_id LIMIT 10
"""


SEARCH_MATCH_BM25_SQL = _bm25_sql(["flight", "booking", "delay"])
SEARCH_BOOL_FILTERED_SQL = _bm25_sql(["flight", "booking"], "lang = 'en' AND n_chars BETWEEN 100 AND 5000")
