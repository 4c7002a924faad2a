from pyspark.sql import functions as F

from contrail.plans import warehouse as wh
from tests.helpers import assert_same, duck


def test_channel_revenue_matches_sql(spark, sf):
    assert_same(wh.channel_revenue(spark, sf), duck(sf), wh.CHANNEL_REVENUE_SQL)


def test_dimensions_and_facts_match_sql(spark, sf):
    con = duck(sf)
    assert_same(wh.dim_channel(spark, sf), con, wh.DIM_CHANNEL_SQL)
    assert_same(wh.dim_date(spark, sf), con, wh.DIM_DATE_SQL)
    assert_same(wh.fact_bookings(spark, sf), con, wh.FACT_BOOKINGS_SQL)
    assert_same(wh.daily_booking_trend(spark, sf), con, wh.DAILY_BOOKING_TREND_SQL)
    assert_same(wh.weekday_channel_average(spark, sf), con, wh.WEEKDAY_CHANNEL_AVERAGE_SQL)


def test_dim_channel_rerun_keeps_keys(spark):
    first = wh.build_dim_channel(spark)
    again = wh.build_dim_channel(spark, first)
    assert sorted(again.collect()) == sorted(first.collect())
    grown = wh.build_dim_channel(spark, first, wh.CHANNELS + ["KIOSK"])
    assert dict((r.channel_name, r.channel_id) for r in grown.collect())["KIOSK"] == 5


def test_fact_load_is_insert_only(spark, sf, scratch):
    booking = spark.read.parquet(f"{sf}/booking.parquet")
    dim = wh.build_dim_channel(spark)
    path = f"{scratch}/fact"
    first = wh.append_facts(spark, path, booking, dim)
    assert first == booking.where(F.col("channel").isin(wh.CHANNELS)).count()
    assert wh.append_facts(spark, path, booking, dim) == 0
    assert spark.read.parquet(path).count() == first


def test_pct_rounds_half_up(spark):
    from contrail.functions.columns import percent_half_up
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5)], "a long, b long")
    got = [r[0] for r in df.select(percent_half_up("a", "b")).collect()]
    assert [str(x) for x in got] == ["12.50", "33.33", "66.67", "0.00"]
