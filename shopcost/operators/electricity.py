"""Electricity costing: meter usage to weekly bills, spread over all logged activity.

Activity is kept at one row per (process, week, part, product) with summed pieces and
minutes. Bills are linear in minutes, so this aggregate carries the whole allocation; the
per-row ledger is only built when a caller asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shopcost.config import (BENDING, BENDING_CODE, DAYS_PER_WEEK, LASER, LASER_CODE,
                             METER_COUNT, NON_SUMMER_RATE, SUMMER_RATE, SUMMER_WEEKS, TARIFF,
                             TAX_FACTOR, WELDING)
from shopcost.functions.calendar import to_minutes
from shopcost.functions.money import pro_rata, sum0
from shopcost.operators.labour import extend_by_routing, stack, unit_costs, with_week_values

TARIFF_SCHEMA = StructType([
    StructField("meter", IntegerType()), StructField("plant", IntegerType()),
    StructField("multiplier", DoubleType()), StructField("energy_rate", DoubleType()),
    StructField("contract_capacity", DoubleType()), StructField("billing_days", DoubleType())])


def tariff_table(spark: SparkSession, tariff=TARIFF) -> DataFrame:
    """The meter tariff as a table, so a plant can supply its own."""
    return spark.createDataFrame(list(tariff), TARIFF_SCHEMA)


def weekly_ledger(laser_facts: DataFrame, bending_facts: DataFrame, welding_facts: DataFrame
                  ) -> DataFrame:
    """(process, week_no, part_no, parent_no, qty, minutes), unique per key.

    Laser minutes are the runs' allocated seconds, bending minutes the job seconds and
    welding minutes the standard minutes.
    """
    cols = ["process", "week_no", "part_no", "parent_no", "qty", "minutes"]
    laser = laser_facts.select(F.lit(LASER).alias("process"), "week_no", "part_no",
                               "parent_no", "qty", to_minutes("alloc_s").alias("minutes"))
    bending = bending_facts.select(F.lit(BENDING).alias("process"), "week_no", "part_no",
                                   "parent_no", "qty", to_minutes("job_s").alias("minutes"))
    welding = welding_facts.select(F.lit(WELDING).alias("process"), "week_no",
                                   F.col("parent_no").alias("part_no"), "parent_no", "qty",
                                   F.col("s").cast("double").alias("minutes"))
    return stack([laser.select(*cols), bending.select(*cols), welding.select(*cols)]) \
        .withColumn("qty", F.col("qty").cast("bigint"))


def activity_ledger(laser_rows: DataFrame, bending_rows: DataFrame, welding_rows: DataFrame,
                    legacy_minutes: bool = False) -> DataFrame:
    """One row per laser pair, bending pair and productive welding pair."""
    laser = laser_rows.select(F.lit(LASER).alias("process"), "week_no", "part_no", "parent_no",
                              F.col("q").alias("qty"),
                              to_minutes("allocated_s", legacy_minutes).alias("minutes"))
    bending = bending_rows.select(F.lit(BENDING).alias("process"), "week_no", "part_no",
                                  "parent_no", F.col("q").alias("qty"),
                                  to_minutes("duration_s", legacy_minutes).alias("minutes"))
    welding = welding_rows.select(F.lit(WELDING).alias("process"), "week_no",
                                  F.col("parent_no").alias("part_no"), "parent_no",
                                  F.col("done_qty").alias("qty"),
                                  F.col("s").cast("double").alias("minutes"))
    return stack([laser, bending, welding]).withColumn("qty", F.col("qty").cast("bigint"))


def weekly_activity_minutes(ledger: DataFrame) -> DataFrame:
    """Minutes per week per process and in total."""
    def part(process: str):
        return F.coalesce(F.sum(F.when(F.col("process") == process, F.col("minutes"))),
                          F.lit(0.0))
    out = ledger.groupBy("week_no").agg(part(LASER).alias("laser_minutes"),
                                        part(BENDING).alias("bending_minutes"),
                                        part(WELDING).alias("welding_minutes"))
    return out.withColumn("total_minutes", F.col("laser_minutes") + F.col("bending_minutes")
                          + F.col("welding_minutes"))


def weekly_meter_usage(meters: DataFrame) -> DataFrame:
    """Usage per (week, meter) from the wide sheet; the leftover header row 0 is dropped."""
    value_cols = [f"consuming_{m}" for m in range(1, METER_COUNT + 1)]
    long = (meters.filter(~F.col("row_no").eqNullSafe(F.lit(0)))
            .unpivot(["week_no"], value_cols, "meter_col", "usage"))
    return (long.filter(F.col("week_no").isNotNull())
            .withColumn("meter", F.substring_index("meter_col", "_", -1).cast("int"))
            .groupBy("week_no", "meter").agg(sum0("usage").alias("usage")))


def billing_scope(ledger: DataFrame) -> DataFrame:
    """Plant paying for each active week: 1 when all three processes are logged, 2 for one."""
    n = ledger.agg(F.count_distinct("process")).scalar()
    plant = F.when(n == 3, F.lit(1)).when(n == 1, F.lit(2)).cast("int")
    return ledger.select("week_no").distinct().withColumn("plant", plant)


def weekly_meter_charges(ledger: DataFrame, meters: DataFrame, tariff: DataFrame,
                         legacy_season: bool = False) -> DataFrame:
    """Net charge per active week and meter, from the following week's usage.

    The season is that of the activity week. ``legacy_season`` reproduces the as-written
    test that treated every week from 23 on as summer and needed a meter row for the
    activity week itself.
    """
    usage = weekly_meter_usage(meters)
    meter_ids = F.array(*[F.lit(m) for m in range(1, METER_COUNT + 1)])
    weeks = ledger.select("week_no").distinct().withColumn("meter", F.explode(meter_ids))
    weeks = weeks.join(F.broadcast(tariff), "meter", "inner")
    nxt = F.broadcast(usage.select((F.col("week_no") - 1).alias("week_no"), "meter", "usage"))
    out = weeks.join(nxt, ["week_no", "meter"], "left")
    w = F.col("week_no")
    if legacy_season:
        own = F.broadcast(usage.select("week_no", "meter", F.lit(True).alias("has_row")))
        out = out.join(own, ["week_no", "meter"], "left")
        summer = (w >= SUMMER_WEEKS[0]) & F.col("has_row").isNotNull()
    else:
        summer = w.between(*SUMMER_WEEKS)
    season = F.when(summer, F.lit(SUMMER_RATE)).otherwise(F.lit(NON_SUMMER_RATE))
    capacity = F.coalesce(F.col("contract_capacity") * season * DAYS_PER_WEEK
                          / F.col("billing_days"), F.lit(0.0))
    charge = (F.col("usage") * F.col("multiplier") * F.col("energy_rate") + capacity) / TAX_FACTOR
    return out.select("week_no", "meter", "plant", "usage", charge.alias("charge"))


def electricity_bill(charges: DataFrame) -> DataFrame:
    """Bill per (week, plant); null when the following week has no meter row."""
    return charges.groupBy("week_no", "plant").agg(F.sum("charge").alias("bill"))


def plant_bill(bills: DataFrame, plant: int = 1) -> DataFrame:
    return bills.filter(F.col("plant") == plant).select("week_no", "bill")


def electricity_allocation(ledger: DataFrame, bills: DataFrame, plant: int = 1) -> DataFrame:
    """Each (process, week, part, product)'s share of the week's plant bill by minutes."""
    minutes = weekly_activity_minutes(ledger).select("week_no", "total_minutes")
    keyed = (ledger.groupBy("process", "week_no", "part_no", "parent_no")
             .agg(F.sum("qty").cast("bigint").alias("qty"), F.sum("minutes").alias("minutes")))
    out = with_week_values(keyed, plant_bill(bills, plant), minutes)
    return out.select("process", "week_no", "part_no", "parent_no", "qty", "minutes",
                      F.coalesce(pro_rata("bill", "minutes", "total_minutes"), F.lit(0.0))
                      .alias("allocated_cost"))


def electricity_unit_cost(allocation: DataFrame) -> DataFrame:
    rows = (allocation.filter(F.col("part_no").isNotNull() & F.col("parent_no").isNotNull())
            .withColumnRenamed("allocated_cost", "cost"))
    return unit_costs(rows, ["process", "part_no", "parent_no"])


def electricity_extended_cost(unit: DataFrame, routing: DataFrame) -> DataFrame:
    """Laser and bending electricity unit cost times the parts each product needs."""
    frames = []
    for process, code in ((LASER, LASER_CODE), (BENDING, BENDING_CODE)):
        rows = unit.filter(F.col("process") == process)
        frames.append(extend_by_routing(rows, routing, code))
    return stack(frames).select("process", "part_no", "parent_no", "qty", "allocated_cost",
                                "unit_cost", "required_qty", "extended_cost")


def weekly_electricity_reconciliation(ledger: DataFrame, bills: DataFrame,
                                      allocation: DataFrame, plant: int = 1) -> DataFrame:
    weeks = ledger.select("week_no").distinct()
    allocated = allocation.groupBy("week_no").agg(sum0("allocated_cost").alias("allocated"))
    out = weeks.join(plant_bill(bills, plant), "week_no", "left") \
        .join(allocated, "week_no", "left")
    out = out.withColumn("allocated", F.coalesce(F.col("allocated"), F.lit(0.0)))
    return out.select("week_no", "bill", "allocated",
                      (F.col("allocated") - F.col("bill")).alias("excess"))
