"""Mix sources to target weights by a low-discrepancy schedule.

The mix is a row of slots. Slot k looks at the k-th van der Corput point (the binary
digits of k mirrored at the point), which falls into the interval of one source on the
line of cumulative targets. So every stretch of the schedule, short or long, holds the
sources close to their shares. The r-th slot of a source takes the r-th block of that
source: its documents in a shuffled order, cut into blocks of equal numbers of words, and
begun anew as often as the target asks for.

Everything is DataFrame functions. Slots and documents are numbered in short stretches
that are added up afterwards, so a source may hold any share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from contrail.llm.common import stored
from contrail.operators.sequences import sequence_within
from contrail.sources.tables import read_table

#: No word of a document is taken more often than this.
MOST_REPEATS = 3
# A document's place in the shuffled order: one of so many stretches, then within it.
_STRETCHES = 1 << 16
# Slots that are numbered together.
_SLOT_GROUP = 1024
# Cells of the line of targets by which a point finds its source.
_CELLS = 4096
_DIGITS = 48


def word_count(text: Column) -> Column:
    """Words between ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                    keep_text: bool = False) -> DataFrame:
    """(id, source, size in words) of every row, stored; ``keep_text`` adds ``text``."""
    kept = [F.col(text_col).cast("string").alias("text")] if keep_text else []
    return stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"), *kept), "sized_documents")


def source_targets(sized: DataFrame, weights: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """(source, source_size, target) of every source in ``weights`` (source, weight).

    All words together are shared out by weight. A target stops at ``most`` times its
    source's size; what is above goes to the other sources by weight, until none is above.
    That is one water level: each target is the lesser of its limit and weight * level. In
    the order of limit per weight, the level is the largest of (words - limits before) /
    (weights from here on). The windows see one row for each source.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = sizes.join(weights.select(F.col("source").alias("named"), F.col("weight").cast("double").alias("weight")),
                      F.col("source").eqNullSafe(F.col("named"))).drop("named")
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source"))
    before, rest = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    rows = rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return stored(rows.select("source", "source_size", F.least(limit, F.col("weight") * F.col("level")).alias("target")), "source_targets")


def scheduled_slots(spark: SparkSession, targets: DataFrame, block_words: int) -> DataFrame:
    """(source, slot, turn): the source of every slot and the slot's number within it, from 0.

    There is a slot for every ``block_words`` words of the targets. Sources whose share is
    too small for any slot share one more at the end.
    """
    line = Window.orderBy(F.col("source").asc_nulls_last())
    shares = targets.where("target > 0").select("source", F.sum("target").over(line).alias("end"), F.sum("target").over(Window.partitionBy()).alias("all"))
    shares = shares.select("source", (F.coalesce(F.lag("end").over(line), F.lit(0.0)) / F.col("all")).alias("low"),
                           F.when(F.lead("end").over(line).isNull(), 2.0).otherwise(F.col("end") / F.col("all")).alias("high"))
    cell = lambda point: F.floor(point * _CELLS)
    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), F.least(cell(F.col("high")), F.lit(_CELLS - 1).cast("long")))))
    total = targets.agg(F.sum("target")).first()[0] or 0
    count = -int(-total // block_words)
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), _DIGITS, "0")), 2, 10).cast("double") / 2.0 ** _DIGITS
    points = spark.range(count).select(F.col("id").alias("slot"), mirrored.alias("point")).withColumn("cell", cell(F.col("point")))
    slots = points.join(cells, "cell").where("low <= point and point < high").select("source", "slot")
    slots = sequence_within(slots, ["source"], ["slot"], F.floor(F.col("slot") / _SLOT_GROUP), "turn").withColumn("turn", F.col("turn") - 1)
    slots = stored(slots, "mix_slots")
    served = slots.where("turn = 0").select(F.col("source").alias("served"))
    small = shares.join(served, F.col("source").eqNullSafe(F.col("served")), "left_anti")
    return slots.union(small.select("source", F.lit(count).cast("long"), F.lit(0).cast("long")))


def _in_shuffled_order(sized: DataFrame, seed: int) -> DataFrame:
    """The documents with ``at``, the words that come before them in their source's order."""
    mixed = F.xxhash64(F.lit(seed), "id", "size")
    rows = sized.where("size > 0").withColumn("mixed", mixed).withColumn("stretch", F.pmod("mixed", F.lit(_STRETCHES)))
    within = Window.partitionBy("source", "stretch").orderBy("mixed", "id", *(["text"] if "text" in sized.columns else []))
    rows = rows.withColumn("at", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    sums = sized.where("size > 0").groupBy(F.col("source").alias("of"), F.pmod(mixed, F.lit(_STRETCHES)).alias("part")).agg(F.sum("size").alias("sum"))
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("of", "part", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    return rows.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("stretch") == F.col("part"))).withColumn(
        "at", F.col("at") + F.col("start")).drop("of", "part", "start", "stretch", "mixed")


def mix_documents(sized: DataFrame, targets: DataFrame, block_words: int = 1024, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: (slot, source, id, first_word, n_words), and ``text`` if
    ``sized`` has it. Read by slot, the pieces are the training stream.

    A source gives its target, rounded to whole words. The same rows and seed give the same
    mix. Documents without words have no piece. Repeated rows take part one by one. Ids and
    sources may be NULL; rows without a source form a source of their own.
    """
    slots = scheduled_slots(sized.sparkSession, targets, block_words)
    turns = slots.groupBy(F.col("source").alias("of")).agg(F.count("*").alias("turns"))
    plan = targets.join(turns, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", "source_size", F.round("target").cast("long").alias("quota"), "turns")
    plan = stored(plan.select("of", "source_size", "quota", F.ceil(F.col("quota") / F.col("turns")).alias("block")).where("quota > 0"), "mix_plan")
    rows = _in_shuffled_order(sized, seed).join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of").where("at < quota")
    rows = rows.withColumn("begin", F.explode(F.sequence("at", F.col("quota") - 1, "source_size")))
    rows = rows.withColumn("end", F.least(F.col("begin") + F.col("size"), "quota"))
    rows = rows.withColumn("turn", F.explode(F.expr("sequence(begin div block, (end - 1) div block)")))
    start = F.greatest("begin", F.col("turn") * F.col("block"))
    pieces = rows.withColumn("first_word", start - F.col("begin")).withColumn("n_words", F.least("end", (F.col("turn") + 1) * F.col("block")) - start)
    named = slots.select(F.col("source").alias("of"), F.col("turn").alias("nth"), "slot")
    mix = pieces.join(named, F.col("source").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("nth")))
    words = F.expr(r"array_join(slice(regexp_extract_all(text, '[^\\x20\\x09-\\x0D]++', 0), int(first_word) + 1, int(n_words)), ' ')")
    return mix.select("slot", "source", "id", "first_word", "n_words", *([words.alias("text")] if "text" in sized.columns else []))


def cyclic_weights(sized: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): weights 1, 2 .. ``cycle`` in turn over the sources by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sized.select("source").distinct().select("source", ((place - 1) % cycle + 1).alias("weight"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its size in words, its source's size and target, and the number of
    words that the mix takes from it."""
    sized = sized_documents(read_table(spark, base_dir, "documents"))
    targets = source_targets(sized, cyclic_weights(sized))
    taken = mix_documents(sized, targets).groupBy(F.col("id").alias("taken_id")).agg(F.sum("n_words").alias("taken"))
    rows = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return rows.join(taken, F.col("id") == F.col("taken_id"), "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
