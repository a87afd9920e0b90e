"""Analyses over the costing inputs: job-time statistics, station load, the multi-level BOM
and learned standard welding times.

The approximate statistics use Spark's sketch aggregates (KLL and HyperLogLog++), which merge
partial sketches map-side, so a busy week never needs all its rows in one task. The BOM walks are
iterative joins, one level per step, with lineage cut by a checkpoint after every level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcost.config import REPORTING_YEAR_2025
from shopcost.operators import bom, estimates
from shopcost.operators import labour as lb
from shopcost.plans.run import CostingRun
from shopcost.sources import joblogs
from shopcost.sources.sinks import output_path
from shopcost.sources.tables import read_table

# Size of the duration sketches; their rank error is about 0.3 % (1 % is allowed).
SKETCH_SIZE = 1_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _kept_store_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Kept jobs of the three logs as (process, week_no, duration_s, item)."""
    run = CostingRun.load(spark, folder)
    frames = []
    for process in joblogs.PROCESSES:
        frames.append(run.kept(process).select(
            F.lit(process).alias("process"), "week_no", "duration_s",
            F.col(joblogs.ITEM[process]).alias("item")))
    return lb.stack(frames)


def approx_job_duration_quantiles(spark: SparkSession, folder: str, sketches: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of job duration per process and week.

    A mergeable sketch of each log file and week is kept below ``sketches``, so a later run reads
    new and changed files only and merges the rest.
    """
    def summed_up(rows: DataFrame, process: str) -> DataFrame:
        return lb.kept_jobs(rows, process, REPORTING_YEAR_2025).groupBy("path", F.col("week_no").alias("week")).agg(
            F.count("*").alias("jobs"), F.kll_sketch_agg_double("duration_s", SKETCH_SIZE).alias("sketch"))

    kept = joblogs.file_summaries(spark, folder, sketches or output_path(spark, "duration_sketches", folder),
                                  "week int, jobs long, sketch binary", summed_up)
    merged = kept.where("jobs > 0").groupBy("process", F.col("week").alias("week_no")).agg(
        F.sum("jobs").alias("jobs"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("process", "week_no", "jobs", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))])


def approx_distinct_items_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct programs, parts or products per process and week."""
    return (_kept_store_rows(spark, folder).groupBy("process", "week_no")
            .agg(F.approx_count_distinct("item", DISTINCT_RSD).cast("double").alias("items")))


def bom_explosion(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity of every item reachable from each top product, over simple paths."""
    return bom.explode_bom(bom.bom_edges(read_table(spark, folder, "routing_bom")))


def bom_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the routing BOM that can reach themselves, with the shortest loop length."""
    return bom.find_cycles(bom.bom_edges(read_table(spark, folder, "routing_bom")))


def std_time_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Welding minutes per unit learned from logged jobs, for every welded product."""
    run = CostingRun.load(spark, folder)
    return estimates.estimate_std_minutes(run.welding_productive, run.parsed_std_times)


def welding_cost_with_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Welding unit cost with learned minutes where the standard time is missing or invalid.

    Products with a valid positive standard time keep it (each listed row counts, as in the
    plain welding cost); every other product uses its learned minutes. ``estimated`` says
    which source a product's minutes came from.
    """
    run = CostingRun.load(spark, folder)
    learned = estimates.estimate_std_minutes(run.welding_productive, run.parsed_std_times)
    minutes = estimates.minutes_with_estimates(run.parsed_std_times, learned)
    unit = lb.welding_unit_cost(run.welding_productive, run.inputs.std_times,
                                run.inputs.wage_weeks, minutes.select("std_parent", "m"))
    flags = minutes.groupBy("std_parent").agg(F.max("estimated").alias("estimated"))
    out = unit.join(flags, unit["parent_no"] == flags["std_parent"], "left")
    return out.select("parent_no", "qty", "allocated_cost", "unit_cost",
                      F.coalesce(F.col("estimated"), F.lit(False)).alias("estimated"))


def station_weekly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Jobs and busy time of each machine or welder per week, and its share of the week.

    Station names are compared as written (a trailing space or other case is another
    station). share is the station's job seconds over all job seconds of its process that
    week; the per-week totals hold at most 54 rows per process, so they are broadcast.
    """
    run = CostingRun.load(spark, folder)
    frames = [run.kept(p).select(F.lit(p).alias("process"),
                                 F.col(joblogs.STATION[p]).alias("station"), "week_no",
                                 "duration_s")
              for p in joblogs.PROCESSES]
    per = (lb.stack(frames).groupBy("process", "station", "week_no")
           .agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("busy_seconds")))
    weeks = per.groupBy("process", "week_no").agg(F.sum("busy_seconds").alias("week_seconds"))
    out = per.join(F.broadcast(weeks), ["process", "week_no"])
    return out.select("process", "station", "week_no", "jobs", "busy_seconds",
                      F.try_divide(F.col("busy_seconds"), F.col("week_seconds")).alias("share"))
