"""A stored inverted index: a search reads only the lists of its own terms.

Terms are runs of letters or digits in lower case, without Russian stop words. Russian words are
cut to their stems, so that inflected forms match; words of other scripts stay as they are. Each term has a list of the documents that hold it.
The lists lie in folders by a hash of the term and are sorted by term, so the files' own
statistics lead a search to the lists it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..functions.stems import STOP_WORDS, stems_of
from ..operators.ranking import top_k
from ..session import materialise, work_path
from ..sources.storage import hash_bucket
from ..sources.tables import read_table
from .search import B, K1, terms_of

_LISTS = "term string, row long, doc_id long, times int, length int, bucket int"


def index_terms(text: Column) -> Column:
    """The stems of a text in order, repeats included; a NULL text has none."""
    words = F.transform(terms_of(F.coalesce(text, F.lit(""))), lambda t: F.replace(t, F.lit("ё"), F.lit("е")))
    return stems_of(F.filter(words, lambda t: ~t.isin(STOP_WORDS)))


def count_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``length`` and ``counts``, the (term, times) of each distinct term, in place
    of the sorted array ``terms``. Equal terms are neighbours, so no shuffle is needed.

    ``starts``, the places where a new term begins, is a column of its own as every count needs
    it: within one expression it would be computed again for each use."""
    starts = F.filter(F.transform("terms", lambda t, i: i), lambda i: (i == 0) | (F.get("terms", i) != F.get("terms", i - 1)))
    placed = docs.withColumns({"length": F.size("terms"), "starts": starts})
    end = lambda n: F.coalesce(F.get("starts", n + 1), F.col("length"))
    counts = F.transform("starts", lambda start, n: F.struct(F.get("terms", start).alias("term"), (end(n) - start).alias("times")))
    return placed.withColumn("counts", counts).drop("terms", "starts")


def build_index(docs: DataFrame, path: str, text_col: str = "text", buckets: int = 64) -> None:
    """Write the index of ``docs`` (doc_id and a text column) to the new folder ``path``.

    Every row is a document of its own, also where ids repeat. Texts are read once, and a
    term that very many documents hold is spread over several tasks and files. A
    search for one term opens the files of one bucket, so a larger corpus wants more ``buckets``."""
    terms = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.sort_array(index_terms(F.col(text_col))).alias("terms"))
    counted = materialise(count_terms(terms), "index_terms")
    lists = counted.select("row", "doc_id", "length", F.inline("counts")).withColumn("bucket", hash_bucket("term", buckets))
    lists.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term").write.partitionBy("bucket").parquet(f"{path}/lists")
    counted.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length"), F.lit(buckets).alias("buckets")).write.parquet(f"{path}/totals")


def lists_of(spark: SparkSession, path: str, query: str) -> DataFrame:
    """The stored lists of the query's terms; nothing else is read."""
    buckets = spark.read.parquet(f"{path}/totals").first().buckets
    found = spark.range(1).select(F.lit(query).alias("query")).select(F.array_distinct(index_terms(F.col("query"))).alias("terms"))
    terms, places = found.select("terms", F.transform("terms", lambda t: hash_bucket(t, buckets))).first()
    return spark.read.schema(_LISTS).parquet(f"{path}/lists").where(F.col("bucket").isin(places) & F.col("term").isin(terms))


def search_index(spark: SparkSession, path: str, query: str, k: int = 10) -> DataFrame:
    """The best ``k`` documents by BM25 over stems (rank_no, doc_id, score). A query of common
    words only finds nothing."""
    totals, lists = spark.read.parquet(f"{path}/totals").first(), lists_of(spark, path, query)
    holding = F.broadcast(lists.groupBy("term").agg(F.count(F.lit(1)).alias("holding")))  # one row a query term
    rarity = F.log(1 + (totals.documents - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    part = rarity * F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("length") / F.lit(totals.mean_length)))
    # Added up in a fixed order, so equal documents have equal scores.
    score = F.aggregate(F.array_sort(F.collect_list(part)), F.lit(0.0), lambda total, x: total + x)
    scored = lists.join(holding, "term").groupBy("row", "doc_id").agg(score.alias("score"))
    return top_k(scored, [F.col("score").desc(), F.col("doc_id")], k).select("rank_no", "doc_id", "score")


def term_counts(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """How often each document of the index at ``path`` has each term (term, doc_id, frequency).
    The lists have that already; only rows of ``docs`` that share an id are added up."""
    lists = spark.read.schema(_LISTS).parquet(f"{path}/lists")
    ids = docs.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.count(F.lit(1)).alias("rows"))
    shared = materialise(ids.where("rows > 1").select("id"), "shared_ids")
    same = lists.doc_id.eqNullSafe(shared.id)
    alone = lists.join(shared, same, "left_anti").select("term", "doc_id", F.col("times").cast("long").alias("frequency"))
    return alone.unionByName(lists.join(shared, same, "left_semi").groupBy("term", "doc_id").agg(F.sum("times").alias("frequency")))


def search_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the index of all documents and return it: how often each document has each term.
    Rows that share an id count together. ``search_index`` answers queries from such an index."""
    path, docs = work_path(spark, "search_index"), read_table(spark, base_dir, "documents")
    build_index(docs, path)
    return term_counts(spark, path, docs)
