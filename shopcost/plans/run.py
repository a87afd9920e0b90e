"""One costing run: the inputs of a plant and a reporting range, and every result of it.

Results are lazy DataFrames built on first use and shared between the results that need
them, so a cost sheet and its audits reuse one plan for the laser and bending costs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcost.config import (BENDING, BENDING_CODE, LASER, LASER_CODE, NESTING,
                             REPORTING_YEAR_2025, WELDING, DateRange)
from shopcost.operators import electricity as el
from shopcost.operators import labour as lb
from shopcost.operators import material as mt
from shopcost.operators import reports as rp
from shopcost.session import shared_dir
from shopcost.sources.tables import Inputs, load_inputs

CODES = {LASER: LASER_CODE, NESTING: LASER_CODE, BENDING: BENDING_CODE}


def _cut(df: DataFrame) -> DataFrame:
    """Materialize a small intermediate result in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class CostingRun:
    def __init__(self, spark: SparkSession, inputs: Inputs, rng: DateRange = REPORTING_YEAR_2025):
        self.spark = spark
        self.inputs = inputs
        self.rng = rng

    @classmethod
    def load(cls, spark: SparkSession, folder: str, rng: DateRange = REPORTING_YEAR_2025
             ) -> "CostingRun":
        return cls(spark, load_inputs(spark, folder), rng)

    # ------------------------------------------------------------------ kept jobs
    @cached_property
    def laser_kept(self) -> DataFrame:
        return lb.kept_jobs(self.inputs.laser_jobs, LASER, self.rng)

    @cached_property
    def bending_kept(self) -> DataFrame:
        return lb.kept_jobs(self.inputs.bending_jobs, BENDING, self.rng)

    @cached_property
    def welding_kept(self) -> DataFrame:
        return lb.kept_jobs(self.inputs.welding_jobs, WELDING, self.rng)

    @cached_property
    def welding_productive(self) -> DataFrame:
        return lb.productive_welding(self.welding_kept)

    def kept(self, process: str) -> DataFrame:
        return {LASER: self.laser_kept, NESTING: self.laser_kept, BENDING: self.bending_kept,
                WELDING: self.welding_kept}[process]

    # ------------------------------------------------------------------ calendar
    @cached_property
    def job_weeks(self) -> DataFrame:
        i = self.inputs
        return lb.stack([lb.job_weeks(i.laser_jobs, LASER, self.rng),
                         lb.job_weeks(i.bending_jobs, BENDING, self.rng),
                         lb.job_weeks(i.welding_jobs, WELDING, self.rng)])

    @cached_property
    def weekly_job_seconds(self) -> DataFrame:
        return lb.stack([lb.weekly_job_seconds(self.kept(p), p) for p in (LASER, BENDING, WELDING)])

    @cached_property
    def weekly_wage_pools(self) -> DataFrame:
        return lb.weekly_wage_pools(self.inputs.wage_weeks)

    # ------------------------------------------------------------------ reduced logs
    # Each log is reduced once per run to one row per (item, week) and the result is
    # checkpointed to the shared folder: every cost, total and ledger of the run is derived
    # from these small tables, so a log is scanned once however many results use it.
    @cached_property
    def laser_program_weeks(self) -> DataFrame:
        return _cut(lb.laser_program_weeks(self.laser_kept))

    @cached_property
    def bending_part_weeks(self) -> DataFrame:
        return _cut(lb.bending_part_weeks(self.bending_kept))

    @cached_property
    def welding_parent_weeks(self) -> DataFrame:
        return _cut(lb.welding_parent_weeks(self.welding_productive))

    # ------------------------------------------------------------------ laser and nesting
    @cached_property
    def laser_facts(self) -> DataFrame:
        return lb.laser_facts(self.laser_kept, self.inputs.nest_lines, self.inputs.routing_bom,
                              self.laser_program_weeks)

    @cached_property
    def laser_week_totals(self) -> DataFrame:
        return lb.week_totals(self.laser_program_weeks, "job_s")

    def _laser_costed(self, process: str) -> DataFrame:
        return lb.costed(self.laser_facts, self.laser_kept, self.inputs.wage_weeks, process,
                         "alloc_s", self.laser_week_totals)

    def laser_unit_cost_for(self, process: str) -> DataFrame:
        return lb.unit_costs(self._laser_costed(process), ["part_no", "parent_no"])

    @cached_property
    def laser_unit_cost(self) -> DataFrame:
        return self.laser_unit_cost_for(LASER)

    @cached_property
    def nesting_unit_cost(self) -> DataFrame:
        return self.laser_unit_cost_for(NESTING)

    def allocated_rows_for(self, process: str) -> DataFrame:
        i = self.inputs
        return lb.laser_allocated_rows(self.laser_kept, i.nest_lines, i.routing_bom,
                                       i.wage_weeks, process)

    @cached_property
    def laser_allocated_rows(self) -> DataFrame:
        return self.allocated_rows_for(LASER)

    @cached_property
    def laser_program_costed(self) -> DataFrame:
        facts = lb.program_week_facts(self.laser_program_weeks, self.inputs.nest_lines,
                                      self.inputs.routing_bom)
        return lb.costed(facts, self.laser_kept, self.inputs.wage_weeks, LASER, "alloc_s",
                         self.laser_week_totals)

    # ------------------------------------------------------------------ bending
    @cached_property
    def bending_facts(self) -> DataFrame:
        return lb.bending_facts(self.bending_kept, self.inputs.routing_bom,
                                self.bending_part_weeks)

    @cached_property
    def bending_week_totals(self) -> DataFrame:
        return lb.week_totals(self.bending_part_weeks, "job_s")

    @cached_property
    def bending_costed(self) -> DataFrame:
        return lb.costed(self.bending_facts, self.bending_kept, self.inputs.wage_weeks,
                         BENDING, "job_s", self.bending_week_totals)

    @cached_property
    def bending_unit_cost(self) -> DataFrame:
        facts = self.bending_costed
        facts = facts.filter(F.col("part_no").isNotNull() & F.col("parent_no").isNotNull())
        return lb.unit_costs(facts, ["part_no", "parent_no"])

    @cached_property
    def bending_allocated_rows(self) -> DataFrame:
        return lb.bending_allocated_rows(self.bending_kept, self.inputs.routing_bom,
                                         self.inputs.wage_weeks)

    # ------------------------------------------------------------------ welding
    @cached_property
    def parsed_std_times(self) -> DataFrame:
        return lb.parsed_std_times(self.inputs.std_times)

    @cached_property
    def welding_facts(self) -> DataFrame:
        return lb.welding_facts(self.welding_productive, self.inputs.std_times,
                                parent_weeks=self.welding_parent_weeks)

    @cached_property
    def welding_costed(self) -> DataFrame:
        return lb.welding_costed_facts(self.welding_productive, self.inputs.std_times,
                                       self.inputs.wage_weeks,
                                       parent_weeks=self.welding_parent_weeks)

    @cached_property
    def welding_unit_cost(self) -> DataFrame:
        return lb.unit_costs(self.welding_costed.filter(F.col("parent_no").isNotNull()),
                             ["parent_no"])

    @cached_property
    def welding_allocated_rows(self) -> DataFrame:
        return lb.welding_allocated_rows(self.welding_productive, self.inputs.std_times,
                                         self.inputs.wage_weeks)

    @cached_property
    def weekly_welding_std_minutes(self) -> DataFrame:
        return lb.weekly_welding_std_minutes(self.welding_productive, self.inputs.std_times)

    @cached_property
    def latest_welding_job(self) -> DataFrame:
        return lb.latest_job(self.welding_kept)

    def welding_single_period_cost(self, legacy: bool = False) -> DataFrame:
        return lb.welding_single_period_cost(self.welding_productive, self.inputs.std_times,
                                             self.inputs.wage_weeks, legacy)

    # ------------------------------------------------------------------ extended costs
    def extended(self, process: str) -> DataFrame:
        unit = {LASER: self.laser_unit_cost, NESTING: self.nesting_unit_cost,
                BENDING: self.bending_unit_cost}[process]
        return lb.extend_by_routing(unit, self.inputs.routing_bom, CODES[process])

    @cached_property
    def extended_all(self) -> dict[str, DataFrame]:
        return {p: self.extended(p) for p in (LASER, NESTING, BENDING)}

    # ------------------------------------------------------------------ material and sheets
    @cached_property
    def material_line_costs(self) -> DataFrame:
        i = self.inputs
        return mt.material_line_costs(i.material_bom, i.hardware_prices, i.sheet_prices)

    @cached_property
    def material_cost(self) -> DataFrame:
        return mt.material_cost(self.material_line_costs)

    @cached_property
    def cost_sheet(self) -> DataFrame:
        rows = rp.cost_rows({f"{p}_cost": self.extended_all[p] for p in (LASER, BENDING)})
        return rp.cost_sheet(self.material_cost, rows, self.inputs.parent_aliases, [LASER, BENDING])

    @cached_property
    def full_cost_sheet(self) -> DataFrame:
        """Cost sheet plus nesting and welding (direct and alias) and the looked-up costs.

        One row per product: one listed under several categories keeps its first category.
        """
        i, processes = self.inputs, [LASER, BENDING, NESTING, WELDING]
        material = self.material_cost.groupBy("parent_no").agg(
            F.min("parent_category").alias("parent_category"),
            F.min_by("material_cost", "parent_category").alias("material_cost"))
        rows = rp.cost_rows({f"{p}_cost": df for p, df in self.extended_all.items()}).union(
            rp.cost_rows({"welding_cost": self.welding_unit_cost}, "unit_cost"))
        sheet = rp.cost_sheet(material, rows, i.parent_aliases, processes)
        sheet = rp.attach_product_costs(sheet, i.product_costs)
        return sheet.select(
            "parent_no", "parent_category", "material_cost", "nesting_cost",
            "nesting_alias_cost", "laser_cost", "laser_alias_cost", "laser_out", "bending_cost",
            "bending_alias_cost", "bending_out", "welding_cost", "welding_alias_cost",
            "welding_out", "paint_cost", "paint_out", "assembly_cost", "other_out",
            "blackening_out", "punching_out")

    @cached_property
    def missing_parents(self) -> DataFrame:
        return rp.missing_parents([self.laser_unit_cost, self.bending_unit_cost],
                                  self.material_cost)

    # ------------------------------------------------------------------ electricity
    @cached_property
    def weekly_ledger(self) -> DataFrame:
        return el.weekly_ledger(self.laser_facts, self.bending_facts, self.welding_facts)

    @cached_property
    def activity_ledger(self) -> DataFrame:
        i = self.inputs
        laser = lb.laser_paired_rows(self.laser_kept, i.nest_lines, i.routing_bom, i.wage_weeks)
        bending = lb.bending_paired_rows(self.bending_kept, i.routing_bom, i.wage_weeks)
        welding = lb.welding_paired_rows(self.welding_productive, i.std_times)
        return el.activity_ledger(laser, bending, welding)

    @cached_property
    def tariff(self) -> DataFrame:
        return el.tariff_table(self.spark)

    @cached_property
    def weekly_meter_charges(self) -> DataFrame:
        return el.weekly_meter_charges(self.weekly_ledger, self.inputs.meter_usage, self.tariff)

    @cached_property
    def electricity_bill(self) -> DataFrame:
        return el.electricity_bill(self.weekly_meter_charges)

    @cached_property
    def electricity_allocation(self) -> DataFrame:
        return el.electricity_allocation(self.weekly_ledger, self.electricity_bill)

    @cached_property
    def electricity_unit_cost(self) -> DataFrame:
        return el.electricity_unit_cost(self.electricity_allocation)

    @cached_property
    def electricity_extended_cost(self) -> DataFrame:
        return el.electricity_extended_cost(self.electricity_unit_cost, self.inputs.routing_bom)

    # ------------------------------------------------------------------ weekly history
    @cached_property
    def labour_facts(self) -> dict[str, DataFrame]:
        """Costed weekly facts per process: week_no, part_no, parent_no, qty, cost."""
        keep = ["week_no", "part_no", "parent_no", "qty", "cost"]
        welding = self.welding_costed.withColumn("part_no", F.col("parent_no"))
        return {LASER: self._laser_costed(LASER).select(*keep),
                NESTING: self._laser_costed(NESTING).select(*keep),
                BENDING: self.bending_costed.select(*keep),
                WELDING: welding.select(*keep)}

    @cached_property
    def weekly_cost_rows(self) -> DataFrame:
        return lb.weekly_unit_costs(self.labour_facts)
