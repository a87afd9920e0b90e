"""A small plant worked through by hand: every number below was computed on paper.

The input rows are made up for the test. The range is four weeks of 2020; week 23 starts
on Sunday 2020-05-31 and week 24 on 2020-06-07.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from shopcost.config import BENDING, LASER, NESTING, DateRange
from shopcost.operators import electricity as el
from shopcost.plans.run import CostingRun
from shopcost.sources.tables import SCHEMAS, Inputs

RANGE = DateRange("2020-05-31 00:00:00", "2020-06-27 23:59:59")


def ts(day: str, hm: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2020-{day} {hm}:00")


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def material_line(parent, component, qty, category, total_weight):
    return (parent, f"product {parent}", "C1", "1", component, "A", "", qty, 0.0, 0.0,
            category, "Y", "Y", "Y", "N", total_weight, 0.0)


@pytest.fixture(scope="module")
def run(spark):
    laser = [(1, "L1", "N1", ts("06-01", "08:00"), ts("06-01", "09:00"), 1, 0),
             (2, "L1", "N2", ts("06-02", "08:00"), ts("06-02", "08:30"), 1, 0),
             (3, "L1", "N9", ts("06-06", "08:00"), ts("06-06", "08:30"), 1, 0),
             (4, "L1", "N1", ts("06-07", "08:00"), ts("06-07", "09:00"), 1, 0),
             (5, "L1", "N1", ts("06-27", "23:30"), ts("06-28", "00:30"), 1, 0)]
    bending = [(1, "B1", "A-1", ts("06-01", "10:00"), ts("06-01", "10:40"), 10, 0),
               (2, "B1", "A-1", ts("06-02", "10:00"), ts("06-02", "10:08"), 0, 0),
               (3, "B1", "D", ts("06-03", "10:00"), ts("06-03", "10:12"), 0, 0)]
    welding = [(i + 1, "W1", p, ts(day, "13:00"), ts(day, "14:00"), 5, done)
               for i, (p, day, done) in enumerate([("A", "06-01", 4), ("B", "06-02", 1),
                                                    ("A", "06-03", 0), ("E", "06-04", 2),
                                                    ("A", "06-08", 4)])]
    meters = [(0, 22, *[999.0] * 7), (1, 23, *[5.0] * 7), (2, 24, *[10.0] * 7),
              (3, 25, *[20.0] * 7)]
    inputs = Inputs(
        laser_jobs=table(spark, "laser_jobs", laser),
        bending_jobs=table(spark, "bending_jobs", bending),
        welding_jobs=table(spark, "welding_jobs", welding),
        nest_lines=table(spark, "nest_lines", [("N1", "A-1", 3), ("N1", "A-2", 1),
                                               ("N2", "B-1", 2), ("N2", "C-1", 0)]),
        routing_bom=table(spark, "routing_bom", [("A-1", "A", 2, "MB"), ("A-2", "A", 1, "MB"),
                                                 ("A-2", "B", 4, "MB"), ("B-1", "B", 0, "MB"),
                                                 ("A-1", "A", 2, "MC")]),
        material_bom=table(spark, "material_bom", [
            material_line("A", "bolt", 4.0, "F01", 0.0), material_line("A", "plate", 1.0, "S01", 2.5),
            material_line("B", "nut", 2.0, "F03", 0.0), material_line("B", "panel", 1.0, "S99", 3.0),
            material_line("Z", "panel", 1.0, "S99", 1.0)]),
        std_times=table(spark, "std_times", [("A", "10"), ("B", "20")]),
        hardware_prices=table(spark, "hardware_prices", [("bolt", 2.0), ("bolt", 2.0),
                                                         ("nut", 1.0), ("nut", 3.0)]),
        sheet_prices=table(spark, "sheet_prices", [("S01", 30.0)]),
        wage_weeks=table(spark, "wage_weeks", [(23, 120.0, 700.0, 600.0, 900.0),
                                               (23, 0.0, 500.0, 0.0, 0.0),
                                               (24, 40.0, 400.0, 0.0, 500.0)]),
        meter_usage=table(spark, "meter_usage", meters),
        parent_aliases=table(spark, "parent_aliases", [("C", "Z")]))
    return CostingRun(spark, inputs, RANGE)


def as_map(df, keys, value):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r[value]
            for r in df.collect()}


def test_weekly_laser_seconds(run):
    got = as_map(run.weekly_job_seconds.filter(F.col("process") == LASER), ["week_no"],
                 "job_seconds")
    assert got == {23: 7200.0, 24: 3600.0}


def test_laser_unit_and_extended_cost(run):
    unit = as_map(run.laser_unit_cost, ["part_no", "parent_no"], "unit_cost")
    assert unit == pytest.approx({("A-1", "A"): 125.0, ("A-2", "A"): 125.0, ("A-2", "B"): 125.0,
                                  ("B-1", "B"): 150.0, ("C-1", "C"): 150.0,
                                  ("None", "None"): 300.0})
    ext = as_map(run.extended(LASER), ["part_no", "parent_no"], "extended_cost")
    assert ext == pytest.approx({("A-1", "A"): 250.0, ("A-2", "A"): 125.0, ("A-2", "B"): 500.0,
                                 ("B-1", "B"): 150.0, ("C-1", "C"): 150.0,
                                 ("None", "None"): 300.0})


def test_laser_allocation_exceeds_pool_with_shared_parts(run):
    alloc = run.laser_allocated_rows.groupBy("week_no").agg(F.sum("allocated_cost").alias("c"))
    assert as_map(alloc, ["week_no"], "c") == pytest.approx({23: 1500.0, 24: 500.0})


def test_nesting_is_a_tenth_of_laser(run):
    laser = as_map(run.laser_unit_cost, ["part_no", "parent_no"], "unit_cost")
    nesting = as_map(run.nesting_unit_cost, ["part_no", "parent_no"], "unit_cost")
    assert nesting == pytest.approx({k: v / 10 for k, v in laser.items()})


def test_bending_unit_and_extended_cost(run):
    unit = as_map(run.bending_unit_cost, ["part_no", "parent_no"], "unit_cost")
    assert unit == pytest.approx({("A-1", "A"): 40.0, ("D", "D"): 120.0})
    ext = as_map(run.extended(BENDING), ["part_no", "parent_no"], "extended_cost")
    assert ext == pytest.approx({("A-1", "A"): 80.0, ("D", "D"): 120.0})


def test_welding_unit_cost(run):
    assert as_map(run.welding_unit_cost, ["parent_no"], "unit_cost") == \
        pytest.approx({"A": 137.5, "B": 300.0, "E": 0.0})


def test_welding_single_period(run):
    fixed = as_map(run.welding_single_period_cost(), ["parent_no"], "allocated_cost")
    assert fixed == pytest.approx({"A": 400.0, "B": 100.0, "E": 0.0})
    legacy = as_map(run.welding_single_period_cost(legacy=True), ["parent_no"],
                    "allocated_cost")
    assert legacy == pytest.approx({"A": 32.0, "B": 8.0, "E": 0.0})


def test_material_cost_and_missing_parents(run):
    assert as_map(run.material_cost, ["parent_no"], "material_cost") == \
        pytest.approx({"A": 83.0, "B": 8.0, "Z": 0.0})
    assert sorted(r[0] for r in run.missing_parents.collect()) == ["C", "D", "None"]


def test_activity_minutes(run):
    minutes = el.weekly_activity_minutes(run.weekly_ledger)
    got = {r["week_no"]: (r["laser_minutes"], r["bending_minutes"], r["welding_minutes"],
                          r["total_minutes"]) for r in minutes.collect()}
    assert got[23] == pytest.approx((150.0, 60.0, 60.0, 270.0))
    assert got[24] == pytest.approx((75.0, 0.0, 40.0, 115.0))


def test_electricity_bill_and_unit_cost(run):
    bills = as_map(run.electricity_bill, ["week_no", "plant"], "bill")
    assert bills[(23, 1)] == pytest.approx(18311.1212, abs=1e-4)
    assert bills[(24, 1)] == pytest.approx(26661.5974, abs=1e-4)
    assert bills[(23, 2)] == pytest.approx(7122.3048, abs=1e-4)
    unit = as_map(run.electricity_unit_cost, ["process", "part_no", "parent_no"], "unit_cost")
    assert unit[(LASER, "A-1", "A")] == pytest.approx(2247.4421, abs=1e-4)
    assert unit[(BENDING, "A-1", "A")] == pytest.approx(271.2759, abs=1e-4)
    assert unit[("welding", "B", "B")] == pytest.approx(1356.3793, abs=1e-4)


def test_cost_sheet(run):
    rows = {r["parent_no"]: (r["material_cost"], r["laser_cost"], r["laser_alias_cost"],
                             r["bending_cost"], r["bending_alias_cost"])
            for r in run.cost_sheet.collect()}
    assert rows.keys() == {"A", "B", "Z"}
    assert rows["A"] == pytest.approx((83.0, 375.0, None, 80.0, None))
    assert rows["B"] == pytest.approx((8.0, 650.0, None, None, None))
    assert rows["Z"] == pytest.approx((0.0, None, 150.0, None, None))


def test_full_cost_sheet(spark, run):
    listed = [(0, "outsourcing", "A"), (1, "outsourcing", "A"), (2, "outsourcing", "A"), (3, "outsourcing", "A"),
              (4, "paint", "A"), (5, "assembly", "Z")]
    lists = spark.createDataFrame([(n, kind, p, 5.0 if kind == "paint" else None, 6.0 if kind == "assembly" else None,
                                    *[10.0 * n + k if kind == "outsourcing" else None for k in range(7)])
                                   for n, kind, p in listed], SCHEMAS["product_costs"])
    full = CostingRun(spark, replace(run.inputs, product_costs=lists), RANGE).full_cost_sheet
    rows = {r["parent_no"]: {k: v for k, v in r.asDict().items() if v is not None} for r in full.collect()}
    common = {"parent_category": "C1"}
    assert rows == {
        "A": pytest.approx(common | {
            "parent_no": "A", "material_cost": 83.0, "nesting_cost": 37.5, "laser_cost": 375.0, "bending_cost": 80.0,
            "welding_cost": 137.5, "paint_cost": 5.0, "laser_out": 20.0, "bending_out": 21.0, "welding_out": 22.0,
            "paint_out": 23.0, "other_out": 24.0, "blackening_out": 25.0, "punching_out": 26.0}),
        "B": pytest.approx(common | {"parent_no": "B", "material_cost": 8.0, "nesting_cost": 65.0, "laser_cost": 650.0,
                                     "welding_cost": 300.0}),
        "Z": pytest.approx(common | {"parent_no": "Z", "material_cost": 0.0, "nesting_alias_cost": 15.0,
                                     "laser_alias_cost": 150.0, "assembly_cost": 6.0})}


def test_nesting_extended_uses_laser_edges(run):
    ext = as_map(run.extended(NESTING), ["part_no", "parent_no"], "extended_cost")
    assert ext[("A-2", "B")] == pytest.approx(50.0)
