"""Reports that purchasing, accounting and production draw from the plant tables."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopcost.config import BENDING, HARDWARE_CATEGORIES, LASER, WELDING
from shopcost.functions.calendar import duration_s, week_start
from shopcost.functions.text import std_minutes
from shopcost.operators import labour as lb
from shopcost.operators import reports as rp
from shopcost.operators.bom import roll_up
from shopcost.plans.run import CostingRun
from shopcost.sources import office
from shopcost.sources.sinks import output_path, read_report, write_report
from shopcost.sources.tables import read_table
from shopcost.sources.workbooks import OFFICE_SHEETS, load_workbook_tables, sheet_table, stored_files


def outsourcing_costs(spark: SparkSession, folder: str) -> DataFrame:
    """What each product costs for work done outside, from its first listed row."""
    return rp.outsourcing_list(read_table(spark, folder, "product_costs"))


def paint_and_assembly_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Paint and assembly cost of each product found in either list, from its first row there."""
    return rp.finishing_list(read_table(spark, folder, "product_costs"))


def make_or_buy(spark: SparkSession, folder: str) -> DataFrame:
    """Own cost against outside cost of each product and process; a saving favours buying."""
    run = CostingRun.load(spark, folder)
    lists = read_table(spark, folder, "product_costs")
    labour = rp.parent_labour_rollup({p: run.extended(p) for p in (LASER, BENDING)})
    own = labour.select("parent_no", "process", F.col("cost").alias("own_cost")).union(
        run.welding_unit_cost.select("parent_no", F.lit(WELDING), "unit_cost")).union(
        rp.finishing_list(lists).select("parent_no", F.lit("paint"), "paint_cost"))
    outside = rp.outsourcing_list(lists).select("parent_no", F.expr(
        "stack(4, 'laser', laser_out, 'bending', bending_out, 'welding', welding_out,"
        " 'paint', paint_out) as (process, outside_cost)"))
    return (own.join(outside, ["parent_no", "process"])
            .where("own_cost is not null and outside_cost is not null")
            .withColumn("saving", F.col("own_cost") - F.col("outside_cost")))


def scrap_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Wages lost to bad pieces per week and program or part.

    A job's cost is linear in its time within a week, so each log is reduced to one row per item
    and week before the wages are attached.
    """
    run = CostingRun.load(spark, folder)
    frames = []
    for process in (LASER, BENDING):
        bad, done = (F.greatest(F.coalesce(c, F.lit(0)), F.lit(0)) for c in ("bad_qty", "done_qty"))
        lost = F.coalesce(F.try_divide(F.col("duration_s") * bad, bad + done), F.lit(0.0))
        items = run.kept(process).groupBy(
            "week_no", F.col(lb.ITEM_COLUMN[process]).alias("item")).agg(
            F.sum(bad).alias("bad_qty"), F.sum(done).alias("done_qty"), F.sum(lost).alias("lost_s"),
            F.sum("duration_s").alias("job_s"))
        costed = lb.costed(items, items, run.inputs.wage_weeks, process, "lost_s",
                           lb.week_totals(items, "job_s"))
        frames.append(costed.where("bad_qty > 0").select(
            F.lit(process).alias("process"), "week_no", "item", "bad_qty", "done_qty",
            F.coalesce("cost", F.lit(0.0)).alias("scrap_cost")))
    return lb.stack(frames)


def weekly_material_use(spark: SparkSession, folder: str) -> DataFrame:
    """Bought-in parts and sheet stock that the products finished in each week used up."""
    run = CostingRun.load(spark, folder)
    finished = run.welding_productive.groupBy("parent_no", "week_no").agg(F.sum("done_qty").alias("done"))
    used = finished.join(run.inputs.material_bom.distinct(), "parent_no")
    return used.groupBy("week_no", "product_category", "component_name").agg(
        F.count_distinct("parent_no").alias("products"),
        F.coalesce(F.sum(F.col("done") * F.col("qty")), F.lit(0.0)).alias("qty"),
        F.coalesce(F.sum(F.col("done") * F.col("total_weight")), F.lit(0.0)).alias("weight"))


def welding_detail(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Productive welding jobs with welder names and standard minutes, in order of their start.

    Written as a report table with a header, in ranges of start time so that no task holds all.
    """
    run = CostingRun.load(spark, folder)
    jobs = run.welding_productive
    minutes = run.parsed_std_times.groupBy("parent_no").agg(F.sum("std_minutes").alias("per_unit"))
    weeks = run.weekly_welding_std_minutes.select(
        "week_no", F.col("std_minutes").alias("week_std_minutes"))
    rows = lb.with_week_values(
        jobs.join(read_table(spark, folder, "workers"), "worker_id", "left")
        .join(minutes, "parent_no", "left"), weeks).select(
        "log_id", "worker_id", "worker_name", "parent_no", "week_no", "start_ts", "end_ts",
        "duration_s", "expected_qty", "done_qty",
        (F.coalesce("per_unit", F.lit(0)) * F.col("done_qty")).cast("bigint").alias("std_minutes"),
        "week_std_minutes")
    path = out or output_path(spark, "welding_detail", folder)
    write_report(rows.repartitionByRange("start_ts", "log_id")
                 .sortWithinPartitions("start_ts", "log_id"), path)
    return read_report(spark, path, rows.schema)


#: Full-width forms become ASCII and capitals small; spaces and hyphens, listed last, go.
_WIDE = "".join(map(chr, range(0xFF01, 0xFF5F))).replace("－", "")
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_WRITTEN = _WIDE + _CAPITALS + " 　-－"
_MEANT = "".join(chr(ord(c) - 0xFEE0) for c in _WIDE).lower() + _CAPITALS.lower()


def key_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt programs, parts and products with the master records they probably mean.

    Both are compared without spaces, hyphens, case and character width.
    """
    frames = []
    for source, table, column, master, master_column in (
            (LASER, "laser_jobs", "program_id", "nest_lines", "program_id"),
            (BENDING, "bending_jobs", "part_no", "routing_bom", "part_no"),
            (WELDING, "welding_jobs", "parent_no", "material_bom", "parent_no"),
            ("routing", "routing_bom", "parent_no", "material_bom", "parent_no")):
        known = read_table(spark, folder, master).select(F.col(master_column).alias("match")).distinct()
        items = read_table(spark, folder, table).groupBy(F.col(column).alias("item")).agg(
            F.count("*").alias("uses"))
        # Spark would move an anti join below the count and sort every log row for it
        items = items.join(known, items["item"] == known["match"], "left").where("match is null").drop(
            "match").withColumn("key", F.translate("item", _WRITTEN, _MEANT)).where("key != ''")
        frames.append(items.join(known.withColumn("key", F.translate("match", _WRITTEN, _MEANT)), "key")
                      .select(F.lit(source).alias("source"), "item", "match", "uses"))
    return lb.stack(frames)


class CalendarRun(CostingRun):
    """Costing of all finished jobs by calendar week: the Sunday a week starts on is its number."""

    @staticmethod
    def _finished(log: DataFrame) -> DataFrame:
        return log.where("end_ts is not null").withColumns({
            "week_no": week_start("start_ts"), "duration_s": duration_s("start_ts", "end_ts")})

    @cached_property
    def laser_kept(self) -> DataFrame:
        return self._finished(self.inputs.laser_jobs)

    @cached_property
    def bending_kept(self) -> DataFrame:
        return self._finished(self.inputs.bending_jobs)

    @cached_property
    def welding_kept(self) -> DataFrame:
        return self._finished(self.inputs.welding_jobs)


def labour_cost_history(spark: SparkSession, folder: str) -> DataFrame:
    """Labour cost per piece for each calendar week over all logged years."""
    run = CalendarRun.load(spark, folder)
    wages = read_table(spark, folder, "wage_history")
    run.inputs = replace(run.inputs, wage_weeks=wages.select(
        F.to_date("week_start").alias("week_no"), *wages.columns[1:]))
    return run.weekly_cost_rows.withColumnRenamed("week_no", "week_start")


def load_std_time_files(spark: SparkSession, folder: str) -> DataFrame:
    """Standard welding times from the headed CSV files that production keeps."""
    files = read_table(spark, folder, "office_files").where(F.col("file_name").endswith(".csv"))
    records = office.csv_records(files, ["product_no", "time"])
    return records.select("file_no", "record_no", "product_no", F.col("time").alias("std_time"),
                          std_minutes("time").alias("std_minutes"))


def multi_level_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of one unit of each product with the products built into it, through all levels."""
    run = CostingRun.load(spark, folder)
    own = run.material_cost.select("parent_no", F.col("material_cost").alias("cost")).union(
        rp.parent_labour_rollup(run.extended_all).select("parent_no", "cost")).union(
        run.welding_unit_cost.select("parent_no", "unit_cost"))
    built_in = run.inputs.routing_bom.where("process_code = 'MZ'")
    return roll_up(own, built_in).where("parent_no != 'None'")


def load_price_workbooks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the office's price, wage, meter and BOM workbooks into typed tables.

    Each table is written below ``out`` with the workbook and the row number of each row. Returns
    the rows of all tables: table, workbook, row_no and the row's values as JSON.
    """
    out = out or output_path(spark, "workbook_tables", folder)
    tables = load_workbook_tables(stored_files(read_table(spark, folder, "office_files")), out)
    return lb.stack([t.select(F.lit(name).alias("table"), "workbook", "row_no",
                              F.to_json(F.struct(*t.columns[2:])).alias("record")) for name, t in tables.items()])


PRICE_MONTH = r"^price-([0-9]{4}-[0-9]{2})\.xlsx$"


def _monthly_prices(books: DataFrame) -> DataFrame:
    """(kind, name, month, price) from the monthly price workbooks; a name's first price there counts."""
    frames = []
    for kind, table in (("hardware", "hardware_prices"), ("sheet", "sheet_prices")):
        name, price = OFFICE_SHEETS[table].headings
        listed = sheet_table(books, OFFICE_SHEETS[table]).select(
            F.lit(kind).alias("kind"), F.col(name).alias("name"),
            F.regexp_extract("workbook", PRICE_MONTH, 1).alias("month"), F.col(price).alias("price"), "row_no")
        frames.append(listed.where("name is not null and price is not null and month != ''")
                      .groupBy("kind", "name", "month").agg(F.min_by("price", "row_no").alias("price")))
    return lb.stack(frames)


def price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase prices that changed from one monthly price workbook to the next that lists them.

    A workbook saved again under its name replaces the earlier one. Empty and text prices are
    skipped, and the first price of a name in a workbook counts.
    """
    prices = _monthly_prices(stored_files(read_table(spark, folder, "office_files")))
    earlier = Window.partitionBy("kind", "name").orderBy("month")
    return prices.withColumns({
        "previous_month": F.lag("month").over(earlier), "previous_price": F.lag("price").over(earlier)}).where(
        "price != previous_price").withColumn("change", F.try_divide("price", "previous_price") - 1)


def material_cost_by_month(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Material cost of each product in the BOM workbooks at the purchase prices of each month.

    A name keeps its latest price until a workbook prices it anew. Lines are first added up per
    product and priced name, as a cost is linear in quantity, so the months multiply these sums only.
    """
    books = stored_files(read_table(spark, folder, "office_files"))
    lines = sheet_table(books, OFFICE_SHEETS["material_bom"]).drop("workbook", "row_no").distinct()
    hardware = F.coalesce(F.col("product_category").isin(*HARDWARE_CATEGORIES), F.lit(False))
    factor = F.when(hardware, F.col("qty")).otherwise(F.col("total_weight"))
    needs = lines.where("parent_no is not null and parent_category is not null").groupBy(
        "parent_no", "parent_category", F.when(hardware, "hardware").otherwise("sheet").alias("kind"),
        F.when(hardware, F.col("component_name")).otherwise(F.col("product_category")).alias("name")).agg(
        F.count("*").alias("lines"), F.count(factor).alias("weighed"), F.sum(factor).alias("factor"))

    names = books.select(F.regexp_extract("workbook", PRICE_MONTH, 1).alias("month")).where("month != ''")
    months = F.array(*[F.lit(r["month"]) for r in names.distinct().collect()]).cast("array<string>")
    until = F.lead("month").over(Window.partitionBy("kind", "name").orderBy("month"))
    prices = _monthly_prices(books).withColumn("until", until).select("kind", "name", "price", F.explode(F.filter(
        months, lambda m: (m >= F.col("month")) & F.coalesce(m < F.col("until"), F.lit(True)))).alias("month"))
    report = needs.withColumn("month", F.explode(months)).join(prices, ["kind", "name", "month"], "left").groupBy(
        "month", "parent_no", "parent_category").agg(
        F.sum("lines").alias("lines"),
        F.sum(F.col("lines") - F.when(F.col("price").isNull(), 0).otherwise(F.col("weighed"))).alias("unpriced"),
        F.coalesce(F.sum(F.col("price") * F.col("factor")), F.lit(0.0)).alias("material_cost"))
    path = out or output_path(spark, "material_cost_by_month", folder)
    write_report(report, path, order_by=["month", "parent_no", "parent_category"])
    return read_report(spark, path, report.schema)
