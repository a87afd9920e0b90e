"""Office files, costs through several levels and labour cost by calendar week."""

from __future__ import annotations

import base64

import pytest

from shopcost.operators.bom import roll_up
from shopcost.plans import reviews
from shopcost.sources.office import csv_records


def test_csv_records(spark):
    # Made-up file: byte order mark, other columns, quotes, a line break and a blank line
    text = '﻿time,remark,product_no\r\n 7 ,"a ""b"",\nc",P1\r\n\r\n,,"P,2"\r\n12\r\n'
    files = spark.createDataFrame([(3, base64.b64encode(text.encode()).decode()), (4, "")],
                                  "file_no long, content string")
    rows = csv_records(files, ["product_no", "time"]).collect()
    assert [tuple(r) for r in rows] == [(3, 1, "P1", " 7 "), (3, 2, "P,2", None), (3, 3, None, "12")]


def test_roll_up_through_levels_and_loops(spark):
    own = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 10.0), ("C", None), ("L", 5.0)],
                                "parent_no string, cost double")
    built = spark.createDataFrame(
        [("B", "A", 2), ("B", "A", 1), ("C", "B", None), ("C", "A", 3), ("D", "C", 4), ("L", "M", 1),
         ("M", "L", 1), ("M", "N", 1), ("A", None, 1), ("A", "A", 9)],
        "part_no string, parent_no string, required_qty long")
    found = {r[0]: tuple(r)[1:] for r in roll_up(own, built).collect()}
    assert found == {"D": (0.0, 0.0, 0.0), "C": (0.0, 0.0, 0.0), "B": (10.0, 0.0, 10.0),
                     "A": (3.0, 20.0, 23.0), "L": (5.0, None, None), "M": (0.0, None, None),
                     "N": (0.0, None, None)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_spends_each_weeks_wages(spark, data_root, scale):
    folder = str(data_root / scale)
    history = reviews.labour_cost_history(spark, folder).toPandas()
    assert not history.duplicated(["week_start", "process", "part_no", "parent_no"]).any()
    assert {d.weekday() for d in history["week_start"]} == {6}
    wages = spark.read.parquet(f"{folder}/wage_history.parquet").toPandas()
    pools = wages.groupby(wages["week_start"].dt.date)["welding_wage"].sum()
    welding = history[history["process"] == "welding"].groupby("week_start")["allocated_cost"].sum()
    assert (welding <= pools.reindex(welding.index).fillna(0) * (1 + 1e-9)).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_price_changes_follow_each_other(spark, data_root, scale):
    found = reviews.price_changes(spark, str(data_root / scale)).toPandas()
    assert len(found) and (found["month"] > found["previous_month"]).all()
    assert not found.duplicated(["kind", "name", "month"]).any()
