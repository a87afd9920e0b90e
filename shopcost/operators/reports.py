"""Cost sheets, roll-ups and audits built from the unit costs of each process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.config import UNATTRIBUTED
from shopcost.functions.money import extend, sum0
from shopcost.operators.labour import routing_edges, stack

OUTSOURCED = ["laser_out", "bending_out", "welding_out", "paint_out", "other_out",
              "blackening_out", "punching_out"]


def cost_rows(costs: dict[str, DataFrame], value: str = "extended_cost") -> DataFrame:
    """Costs of several processes as rows: parent_no, the column they belong in, and value."""
    return stack([df.select("parent_no", F.lit(name).alias("column"), F.col(value).alias("value"))
                  for name, df in costs.items()])


def with_aliases(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """``rows`` and, for renamed products, copies under the accounting spelling.

    A copy belongs in a column of its own, ``laser_alias_cost`` for ``laser_cost``, and leaves
    the cost of the original product as it is.
    """
    names = aliases.groupBy("parent_no").agg(F.collect_list("alias_no").alias("names"))
    alias = F.regexp_replace("column", "_cost$", "_alias_cost")
    copies = F.transform(F.coalesce("names", F.array().cast("array<string>")),
                         lambda name: F.struct(name.alias("parent_no"), alias.alias("column")))
    own = F.array(F.struct("parent_no", "column"))
    return rows.join(names, "parent_no", "left").select(
        F.explode(F.concat(own, copies)).alias("to"), "value").select("to.*", "value")


def cost_columns(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The sum of each product's rows in each of ``columns``: null without rows, 0 if all are null.

    One aggregate makes all columns, so a sheet needs one join however many it has.
    """
    own = {c: F.col("column") == c for c in columns}
    return rows.where(F.col("parent_no").isNotNull()).groupBy("parent_no").agg(
        *[F.when(F.count_if(is_own) > 0, sum0(F.when(is_own, F.col("value")))).alias(c) for c, is_own in own.items()])


def cost_sheet(material: DataFrame, rows: DataFrame, aliases: DataFrame, processes: list[str]) -> DataFrame:
    """Material cost and the cost of each process per product, each with its alias column.

    ``rows`` come from ``cost_rows``, with columns such as ``laser_cost``. Products without material
    rows are absent; ``missing_parents`` lists them.
    """
    columns = [f"{p}{kind}_cost" for p in processes for kind in ("", "_alias")]
    return material.join(cost_columns(with_aliases(rows, aliases), columns), "parent_no", "left").select(
        "parent_no", "parent_category", "material_cost", *columns)


def missing_parents(unit_costs: list[DataFrame], material: DataFrame) -> DataFrame:
    """Products that received labour cost but have no material cost row."""
    parents = stack([u.select("parent_no") for u in unit_costs]) \
        .filter(F.col("parent_no").isNotNull()).distinct()
    known = material.select("parent_no").distinct()
    return parents.join(known, "parent_no", "left_anti")


def parent_labour_rollup(extended: dict[str, DataFrame]) -> DataFrame:
    frames = [e.filter(F.col("parent_no").isNotNull()).select(
        F.lit(p).alias("process"), "parent_no", "extended_cost") for p, e in extended.items()]
    return (stack(frames).groupBy("process", "parent_no")
            .agg(F.count(F.lit(1)).alias("parts"), sum0("extended_cost").alias("cost")))


def alias_cost_rollup(extended: dict[str, DataFrame], aliases: DataFrame) -> DataFrame:
    frames = [e.select(F.lit(p).alias("process"), "parent_no", "extended_cost")
              for p, e in extended.items()]
    joined = stack(frames).join(aliases.select("parent_no", "alias_no"), "parent_no", "inner")
    return joined.groupBy("process", "alias_no").agg(sum0("extended_cost").alias("cost"))


def shared_part_overcount(unit_costs: dict[str, DataFrame]) -> DataFrame:
    """Parts costed in full under two or more products, and the cost counted twice."""
    frames = [u.select(F.lit(p).alias("process"), "part_no", "parent_no", "allocated_cost")
              for p, u in unit_costs.items()]
    rows = stack(frames).filter((F.col("parent_no") != UNATTRIBUTED)
                                & (F.col("part_no") != UNATTRIBUTED))
    out = (rows.groupBy("process", "part_no")
           .agg(F.count(F.lit(1)).alias("parents"),
                F.count_distinct("parent_no").alias("distinct_parents"),
                F.sum("allocated_cost").alias("counted_cost"),
                F.max("allocated_cost").alias("single_cost"))
           .filter(F.col("distinct_parents") >= 2))
    return out.select("process", "part_no", "parents", "counted_cost", "single_cost",
                      (F.col("counted_cost") - F.col("single_cost")).alias("overcount"))


def unattributed_laser_cost(program_facts: DataFrame) -> DataFrame:
    """Per week, laser wages landing on runs of programs with no nest lines or parts.

    Built from (program, week, part, product) rows: every run of a program belongs to that
    program only, so the runs with a 'None' row are the program's runs that week.
    """
    none = F.col("part_no") == UNATTRIBUTED
    per_program = (program_facts.groupBy("week_no", "program_id")
                   .agg(F.max(F.when(none, F.col("jobs"))).alias("none_runs"),
                        F.sum(F.when(none, F.col("cost"))).alias("none_cost"),
                        F.sum("cost").alias("total_cost")))
    out = (per_program.groupBy("week_no")
           .agg(F.coalesce(F.sum("none_runs"), F.lit(0)).cast("bigint").alias("runs"),
                sum0("none_cost").alias("none_cost"), sum0("total_cost").alias("total_cost")))
    return out.withColumn("share", F.try_divide(F.col("none_cost"), F.col("total_cost")))


def product_cost_by_week(weekly: DataFrame, routing: DataFrame, codes: dict[str, str]
                         ) -> DataFrame:
    """Labour per product unit per week: parts extended by their edges, welding as is.

    A cost is linear in the required parts, so edges are first added up per part and product, and
    one join serves all processes. Rows of ``weekly`` have a part and a product.
    """
    needed = stack([routing_edges(routing, code).select(
        F.lit(process).alias("process"), F.col("edge_part").alias("part_no"),
        F.col("edge_parent").alias("parent_no"), extend(F.lit(1), "required_qty").alias("needed"))
        for process, code in codes.items()])
    keys = ["process", "part_no", "parent_no"]
    needed = needed.groupBy(*keys).agg(F.sum("needed").alias("needed"))
    n = int(weekly.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = weekly.select("week_no", *keys, "unit_cost").repartition(n, *keys).join(needed, keys, "left")
    return (rows.groupBy("week_no", "parent_no")
            .agg(F.count_distinct("process").alias("processes"),
                 sum0(F.col("unit_cost") * F.coalesce("needed", F.lit(1))).alias("labour_cost")))


def welding_parents_without_std_time(productive: DataFrame, parsed: DataFrame) -> DataFrame:
    """Welded products with no valid positive standard time: their welding cost is 0."""
    usable = parsed.filter(F.col("valid") & (F.col("std_minutes") > 0)) \
        .select("parent_no").distinct()
    listed = parsed.select("parent_no").distinct().withColumn("listed", F.lit(True))
    jobs = (productive.filter(F.col("parent_no").isNotNull()).groupBy("parent_no")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("done_qty").alias("done_qty")))
    out = jobs.join(usable, "parent_no", "left_anti").join(listed, "parent_no", "left")
    return out.select("parent_no", "jobs", "done_qty",
                      F.coalesce(F.col("listed"), F.lit(False)).alias("listed"))


def wage_allocation_reconciliation(allocated: dict[str, DataFrame], kept_weeks: dict[str, DataFrame],
                                   pools: DataFrame) -> DataFrame:
    """Per process and week with kept jobs: pool, allocated cost and the excess."""
    from shopcost.operators.labour import POOL_COLUMN
    frames = []
    for process, rows in allocated.items():
        weeks = kept_weeks[process].select("week_no").distinct()
        sums = rows.groupBy("week_no").agg(sum0("cost").alias("allocated"))
        pool = pools.select("week_no", F.col(POOL_COLUMN[process]).alias("pool"))
        frames.append(weeks.join(sums, "week_no", "left").join(F.broadcast(pool), "week_no",
                                                               "left")
                      .select(F.lit(process).alias("process"), "week_no", "pool",
                              F.coalesce(F.col("allocated"), F.lit(0.0)).alias("allocated")))
    return stack(frames).withColumn("excess", F.col("allocated") - F.col("pool"))


def total_product_cost(material: DataFrame, extended: dict[str, DataFrame],
                       welding_unit: DataFrame, electricity_ext: DataFrame,
                       electricity_unit: DataFrame) -> DataFrame:
    """Every computed cost of one product unit side by side, and their sum."""
    columns = [f"{p}_cost" for p in (*extended, "welding", "electricity")]
    welding_power = electricity_unit.filter(F.col("process") == "welding")
    rows = stack([
        cost_rows({f"{p}_cost": df for p, df in extended.items()} | {"electricity_cost": electricity_ext}),
        cost_rows({"welding_cost": welding_unit.filter(F.col("unit_cost").isNotNull()),
                   "electricity_cost": welding_power}, "unit_cost")])
    out = material.join(cost_columns(rows, columns), "parent_no", "left")
    costs = ["material_cost", "nesting_cost", "laser_cost", "bending_cost", "welding_cost", "electricity_cost"]
    total = F.lit(0.0)
    for c in costs:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return out.select("parent_no", "parent_category", *costs, total.alias("total_cost"))


def _first_listed(lists: DataFrame, kind: str, columns: list[str]) -> DataFrame:
    """The costs of each product in one list, all from the first row that names it."""
    rows = lists.filter((F.col("kind") == kind) & F.col("parent_no").isNotNull())
    return (rows.groupBy("parent_no").agg(F.min_by(F.struct(*columns), "row_no").alias("first"))
            .select("parent_no", "first.*"))


def outsourcing_list(lists: DataFrame) -> DataFrame:
    """Costs of work done outside per product; the list starts with two heading rows."""
    return _first_listed(lists.filter(F.col("row_no") > 1), "outsourcing", OUTSOURCED)


def finishing_list(lists: DataFrame) -> DataFrame:
    """Paint and assembly costs of the products in either list."""
    return _first_listed(lists, "paint", ["paint_cost"]).join(
        _first_listed(lists, "assembly", ["assembly_cost"]), "parent_no", "full")


def attach_product_costs(sheet: DataFrame, lists: DataFrame | None) -> DataFrame:
    """Add looked-up paint, assembly and outside costs per product (null when not listed)."""
    if lists is None:
        return sheet.withColumns({c: F.lit(None).cast("double")
                                  for c in ["paint_cost", "assembly_cost", *OUTSOURCED]})
    return (sheet.join(finishing_list(lists), "parent_no", "left")
            .join(outsourcing_list(lists), "parent_no", "left"))
