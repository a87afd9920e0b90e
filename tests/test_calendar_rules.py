"""Calendar, parsing and repair rules on hand-made values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shopcost.functions.calendar import duration_s, to_minutes, week_no
from shopcost.functions.money import floor_quantity, repair_done_qty
from shopcost.functions.text import part_prefix, std_minutes, std_minutes_valid


def test_week_starts_on_sunday(spark):
    days = [("2020-01-04", 1), ("2020-01-05", 2), ("2020-12-31", 53), ("2021-01-01", 1),
            ("2023-01-01", 2), ("2023-12-31", 54), ("2025-01-01", 1), ("2025-01-05", 2),
            ("2025-12-31", 53)]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(d), w) for d, w in days],
                               "ts timestamp_ntz, expected int")
    got = df.select(week_no("ts").alias("w"), "expected").collect()
    assert all(r["w"] == r["expected"] for r in got)


def test_week_agrees_with_strftime_for_every_day(spark):
    start = dt.date(2019, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(365 * 8)]
    df = spark.createDataFrame([(dt.datetime.combine(d, dt.time()),) for d in days],
                               "ts timestamp_ntz")
    got = [r[0] for r in df.select(week_no("ts")).collect()]
    assert got == [int(d.strftime("%U")) + 1 for d in days]


def test_duration_and_minutes(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 2, 9, 0, 0, 500000)),
         (dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 7)),
         (dt.datetime(2025, 1, 1, 8), None)], "s timestamp_ntz, e timestamp_ntz")
    rows = df.select(duration_s("s", "e").alias("d"),
                     to_minutes(duration_s("s", "e")).alias("m"),
                     to_minutes(duration_s("s", "e"), legacy=True).alias("legacy")).collect()
    assert rows[0]["d"] == 90000.5 and rows[0]["m"] == 90000.5 / 60 and rows[0]["legacy"] == 60.0
    assert rows[1]["d"] == -3600.0
    assert rows[2]["d"] is None


def test_part_prefix(spark):
    df = spark.createDataFrame([("X-1-2",), ("X",), ("-1",), (None,), ("AB-01 ",)], "p string")
    got = [r[0] for r in df.select(part_prefix("p")).collect()]
    assert got == ["X", "X", "", None, "AB"]


def test_std_minutes_parsing(spark):
    values = [" 12 ", "12.5", "tbd", "", None, "１２", "+7", "-3", "007"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = df.select(std_minutes("t").alias("m"), std_minutes_valid("t").alias("v")).collect()
    assert [r["m"] for r in got] == [12, 0, 0, 0, 0, 0, 7, -3, 7]
    assert [r["v"] for r in got] == [True, False, False, False, False, False, True, True, True]


def test_quantity_repairs(spark):
    df = spark.createDataFrame([(0, 3), (0, 0), (0, None), (None, 2), (-2, 2), (5, 2)],
                               "done long, req long")
    got = df.select(repair_done_qty("done", "req").alias("q"),
                    floor_quantity(F.col("done")).alias("f")).collect()
    assert [r["q"] for r in got] == [3, 1, 1, None, -2, 5]
    assert [r["f"] for r in got] == [1, 1, 1, 1, 1, 5]
