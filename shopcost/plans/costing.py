"""Costing jobs over a folder of plant tables, for the 2025 reporting year.

Each function takes a Spark session and the folder holding the tables and returns the
result as a lazy DataFrame, ready to show, write or join further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcost.config import BENDING, LASER, NESTING
from shopcost.operators import electricity as el
from shopcost.operators import labour as lb
from shopcost.operators import material as mt
from shopcost.operators import reports as rp
from shopcost.plans.run import CODES, CostingRun
from shopcost.sources.sinks import output_path, read_report, write_report

UNIT_COLUMNS = ["part_no", "parent_no", "qty", "allocated_cost", "unit_cost"]
EXTENDED_COLUMNS = UNIT_COLUMNS + ["required_qty", "extended_cost"]


def _run(spark: SparkSession, folder: str) -> CostingRun:
    return CostingRun.load(spark, folder)


# --------------------------------------------------------------------------- calendar

def job_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Week number, duration and range membership of every job of the three logs."""
    return _run(spark, folder).job_weeks


def weekly_job_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Kept jobs and job seconds per process and week: the time-based split denominator."""
    return _run(spark, folder).weekly_job_seconds


def weekly_wage_pools(spark: SparkSession, folder: str) -> DataFrame:
    """The four wage pools of each week."""
    return _run(spark, folder).weekly_wage_pools


def nest_program_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces per nest program, raw and as used to split a sheet's time."""
    return lb.nest_program_totals(_run(spark, folder).inputs.nest_lines)


def part_parent_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Product inferred from each part number, and whether the routing gives a parent."""
    from shopcost.functions.text import part_prefix
    i = _run(spark, folder).inputs
    parts = lb.stack([i.nest_lines.select("part_no"), i.bending_jobs.select("part_no"),
                      i.routing_bom.select("part_no")]).filter(F.col("part_no").isNotNull()) \
        .distinct()
    routed = (i.routing_bom.filter(F.col("parent_no").isNotNull()).select("part_no").distinct()
              .withColumn("has_route", F.lit(True)))
    return (parts.join(routed, "part_no", "left")
            .select("part_no", part_prefix("part_no").alias("fallback_parent"),
                    F.coalesce(F.col("has_route"), F.lit(False)).alias("has_route")))


def parsed_std_times(spark: SparkSession, folder: str) -> DataFrame:
    """Standard welding minutes per unit as costing reads them."""
    return _run(spark, folder).parsed_std_times


# --------------------------------------------------------------------------- laser, nesting

def laser_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Laser labour per piece for each (part, product)."""
    return _run(spark, folder).laser_unit_cost.select(*UNIT_COLUMNS)


def laser_extended_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Laser labour per product unit: unit cost times the parts the product needs."""
    return _run(spark, folder).extended(LASER).select(*EXTENDED_COLUMNS)


def laser_allocated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each laser run's time and wage share per part and product."""
    return _run(spark, folder).laser_allocated_rows


def nesting_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Nesting wages per piece, spread over laser time."""
    return _run(spark, folder).nesting_unit_cost.select(*UNIT_COLUMNS)


def nesting_extended_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).extended(NESTING).select(*EXTENDED_COLUMNS)


# --------------------------------------------------------------------------- bending

def bending_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Bending labour per piece for each (part, product)."""
    return _run(spark, folder).bending_unit_cost.select(*UNIT_COLUMNS)


def bending_extended_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).extended(BENDING).select(*EXTENDED_COLUMNS)


def bending_allocated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each bending job's wage share per product, with its repaired quantity."""
    return _run(spark, folder).bending_allocated_rows


# --------------------------------------------------------------------------- welding

def welding_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Welding labour per product unit, weighted by standard minutes."""
    return _run(spark, folder).welding_unit_cost.select("parent_no", "qty", "allocated_cost",
                                                        "unit_cost")


def welding_allocated_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).welding_allocated_rows


def weekly_welding_std_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).weekly_welding_std_minutes


def latest_welding_job(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).latest_welding_job


def welding_single_period_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Welding unit cost with the range as one period, paid from the latest week's pool."""
    return _run(spark, folder).welding_single_period_cost()


# --------------------------------------------------------------------------- material, sheets

def material_line_costs(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).material_line_costs


def material_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).material_cost


def cost_sheet_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The cost sheet as a lazy DataFrame (material, laser and bending per product)."""
    return _run(spark, folder).cost_sheet


def cost_sheet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The flagship cost sheet, written as a report table with a header and read back.

    Each run replaces the previous report at ``out`` (by default below the shared folder). Rows
    stand in the order of product and category.
    """
    sheet = cost_sheet_frame(spark, folder)
    path = out or output_path(spark, "cost_sheet", folder)
    write_report(sheet, path, order_by=["parent_no", "parent_category"])
    return read_report(spark, path, sheet.schema)


def full_cost_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Cost sheet with nesting, welding, paint, assembly and outsourced costs.

    The lists of looked-up costs (``product_costs``) are an optional input of the folder;
    absent, their columns are null.
    """
    return _run(spark, folder).full_cost_sheet


def missing_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Products with laser or bending cost but no material row: the sheet omits them."""
    return _run(spark, folder).missing_parents


def parent_labour_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return rp.parent_labour_rollup(_run(spark, folder).extended_all)


def alias_cost_rollup(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return rp.alias_cost_rollup(run.extended_all, run.inputs.parent_aliases)


def first_material_line_per_parent(spark: SparkSession, folder: str) -> DataFrame:
    return mt.first_material_line_per_parent(_run(spark, folder).inputs.material_bom)


def total_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return rp.total_product_cost(run.material_cost, run.extended_all, run.welding_unit_cost,
                                 run.electricity_extended_cost, run.electricity_unit_cost)


def finishing_and_outsourcing_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Paint, assembly and outsourced-process unit costs attached to each product."""
    run = _run(spark, folder)
    products = run.material_cost.select("parent_no", "parent_category")
    return rp.attach_product_costs(products, run.inputs.product_costs)


# --------------------------------------------------------------------------- audits

def shared_part_overcount(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return rp.shared_part_overcount({LASER: run.laser_unit_cost,
                                     BENDING: run.bending_unit_cost})


def unattributed_laser_cost(spark: SparkSession, folder: str) -> DataFrame:
    return rp.unattributed_laser_cost(_run(spark, folder).laser_program_costed)


def product_cost_by_week(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return rp.product_cost_by_week(run.weekly_cost_rows, run.inputs.routing_bom, CODES)


def welding_parents_without_std_time(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return rp.welding_parents_without_std_time(run.welding_productive, run.parsed_std_times)


def wage_allocation_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    facts = run.labour_facts
    return rp.wage_allocation_reconciliation(
        facts, {p: run.kept(p) for p in facts}, run.weekly_wage_pools)


# --------------------------------------------------------------------------- electricity

def activity_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All laser, bending and welding activity in one shape, one row per paired row."""
    return _run(spark, folder).activity_ledger


def weekly_activity_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return el.weekly_activity_minutes(_run(spark, folder).weekly_ledger)


def weekly_meter_usage(spark: SparkSession, folder: str) -> DataFrame:
    return el.weekly_meter_usage(_run(spark, folder).inputs.meter_usage)


def billing_scope(spark: SparkSession, folder: str) -> DataFrame:
    return el.billing_scope(_run(spark, folder).weekly_ledger)


def weekly_meter_charges(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).weekly_meter_charges


def electricity_bill(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).electricity_bill


def electricity_allocation(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).electricity_allocation


def electricity_unit_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).electricity_unit_cost.select(
        "process", "part_no", "parent_no", "qty", "allocated_cost", "unit_cost")


def electricity_extended_cost(spark: SparkSession, folder: str) -> DataFrame:
    return _run(spark, folder).electricity_extended_cost


def weekly_electricity_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    run = _run(spark, folder)
    return el.weekly_electricity_reconciliation(run.weekly_ledger, run.electricity_bill,
                                                run.electricity_allocation)


def weekly_cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-week unit labour cost of each process and (part, product)."""
    return _run(spark, folder).weekly_cost_rows
