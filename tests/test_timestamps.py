import datetime as dt

from pyspark.sql import functions as F

from marketlens.functions import timestamps as ts


def test_parse_accepts_only_real_times_in_the_one_layout(spark):
    texts = ["2021-02-28 10:00:00", "2021-02-30 10:00:00", "2021-02-29 00:00:00", "2024-02-29 23:59:59",
             "0000-00-00 00:00:00", "n/d", "", None, "2021-1-5 10:00:00", "2021-01-05T10:00:00",
             "2021-01-05 10:00:00.5", "2021-01-05 24:00:00", " 2021-01-05 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(ts.parse_timestamp("s")).collect()]
    assert got == [dt.datetime(2021, 2, 28, 10), None, None, dt.datetime(2024, 2, 29, 23, 59, 59),
                   None, None, None, None, None, None, None, None, None]


def test_days_between_floors_toward_minus_infinity(spark):
    rows = [("2021-01-01 23:00:00", "2021-01-02 01:00:00"), ("2021-01-02 01:00:00", "2021-01-01 23:00:00"),
            ("2021-01-01 12:00:00", "2021-01-05 18:00:00"), ("2021-01-01 12:00:00", "2021-01-10 00:00:00"),
            ("2021-01-10 00:00:00", "2021-01-05 18:00:00"), (None, "2021-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "a string, b string").select(
        ts.parse_timestamp("a").alias("a"), ts.parse_timestamp("b").alias("b"))
    got = [r[0] for r in df.select(ts.days_between("b", "a")).collect()]
    assert got == [0, -1, 4, 8, -5, None]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2021-01-09 22:15:00",), ("2021-01-11 03:00:00",), (None,)], "s string")
    df = df.select(ts.parse_timestamp("s").alias("t"))
    got = df.select(ts.weekday("t"), ts.weekday_name("t"), ts.is_weekend("t"), ts.year_month("t")).collect()
    assert [tuple(r) for r in got] == [(5, "Sábado", 1, "2021-01"), (0, "Lunes", 0, "2021-01"),
                                       (None, None, 0, None)]


def test_percent_rounds_half_to_even_on_the_binary_value(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (0, 5), (1, 0)], "p long, w long")
    got = [r[0] for r in df.select(ts.percent("p", "w")).collect()]
    assert got == [12.5, 33.33, 0.0, None]
    assert [r[0] for r in spark.range(1).select(ts.round_half_even(F.lit(0.125), 2)).collect()] == [0.12]


def test_percent_rounds_halves_to_even(spark):
    from marketlens.functions.timestamps import percent
    row = spark.createDataFrame([(17, 800), (1, 0)], "a int, b int").select(percent("a", "b").alias("p")).collect()
    assert [r.p for r in row] == [2.12, None]
