"""Values at the edges: very large sums and row numbers, and keys or lines made to be misread."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from contrail.functions.columns import half_up_ratio, percent_half_up
from contrail.plans.generators import stand_in_passengers
from contrail.sources.generate import unit_draw
from contrail.sources.sensors import split_lines


def test_ratio_of_sums_near_the_end_of_64_bits(spark):
    row = spark.createDataFrame([(9_000_000_000_000_000_001, 2_000_000_000), (-5, 2), (7, 0)], "n long, d long")
    got = [r[0] for r in row.select(half_up_ratio("n", "d")).collect()]
    assert got == [Decimal("4500000000.00"), Decimal("-2.50"), None]
    assert row.select(percent_half_up("n", "n")).first()[0] == Decimal("100.00")


def test_passports_of_very_large_row_numbers(spark):
    first = spark.range(1).select(F.lit(5_000_000_000).alias("k"))
    number = F.pmod(F.col("k").cast("decimal(20,0)") * F.lit(7_919_000_003) + F.lit(12345), F.lit(10_000_000_000)).cast("long")
    assert first.select(number).first()[0] == (5_000_000_000 * 7_919_000_003 + 12345) % 10_000_000_000
    rows = stand_in_passengers(spark, 5000).select("passport_series", "passport_number").distinct()
    assert rows.count() == 5000


def test_draws_are_finer_than_any_table(spark):
    found = spark.range(200_000).select(unit_draw(1, F.col("id"), 1).alias("u"))
    assert found.distinct().count() == 200_000 and found.where("u < 0 or u >= 1").count() == 0


def test_overlong_stamps_and_line_breaks_are_malformed(spark):
    at = dt.datetime(2025, 7, 1)
    lines = ["m,a=b value=1 1750000000000000000", "m,a=b value=2 " + "9" * 25, "m,a=b value=3\n", "m,a=b value=4", None]
    parsed, rejected = split_lines(spark.createDataFrame([(at, x, i) for i, x in enumerate(lines)], "received_at timestamp, line string, _row_order int"))
    assert sorted(r.value for r in parsed.collect()) == [1.0, 4.0] and rejected.count() == 3
