import datetime

from pyspark.sql import functions as F

from tessera.functions import iso_weekday, lifetime_value, parse_timestamp, per_mille, threshold_label


def test_lifetime_value_cases(spark):
    df = spark.createDataFrame(
        [(100, 20.0, 0.5), (10, 20.0, 0.5), (100, 0.0, 0.5), (None, 20.0, 0.5), (5, None, 0.1),
         (7, 1.0, None), (100, 20.0, 1.5)], "revenue long, cost double, rate double")
    got = [r[0] for r in df.select(lifetime_value("revenue", "cost", "rate")).collect()]
    assert got == [2.0, -0.25, None, None, None, None, 6.0]


def test_per_mille_is_truncating_integer_division(spark):
    df = spark.createDataFrame([(2, 3), (5, 0), (None, 10), (3000000, 1), (7, None)],
                               "num long, den long")
    got = [r[0] for r in df.select(per_mille("num", "den")).collect()]
    assert got == [666, None, None, 3000000000, None]


def test_parse_timestamp_formats(spark):
    texts = ["03/04/2024 05:06", "junk", "2024-02-30 10:00:00", "  2024-01-01 12:28:51 ",
             "2024-07-01T08:09:10", "", None, "2024-13-01 00:00:00", "12/31/2025 23:59"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [datetime.datetime(2024, 3, 4, 5, 6), None, None,
                   datetime.datetime(2024, 1, 1, 12, 28, 51), datetime.datetime(2024, 7, 1, 8, 9, 10),
                   None, None, None, datetime.datetime(2025, 12, 31, 23, 59)]


def test_iso_weekday(spark):
    # 2024-01-01 was a Monday, 2024-01-07 a Sunday.
    df = spark.createDataFrame([(datetime.datetime(2024, 1, d),) for d in range(1, 8)], "ts timestamp_ntz")
    assert [r[0] for r in df.select(iso_weekday("ts")).collect()] == [1, 2, 3, 4, 5, 6, 7]


def test_threshold_label(spark):
    df = spark.createDataFrame([(0.9,), (0.5,), (0.2,), (float("nan"),), (None,)], "p double")
    assert [r[0] for r in df.select(threshold_label(F.col("p"))).collect()] == [1, 0, 0, None, None]


def test_parse_timestamp_keeps_wall_clock_in_a_gap(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 02:30:00",), ("03/10/2024 02:30",)], "t string")
        got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [datetime.datetime(2024, 3, 10, 2, 30)] * 2
