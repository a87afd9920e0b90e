"""Labour costing: spread weekly wage pools over laser, bending and welding jobs.

Every process follows one pattern: weigh the rows, total the weights per week, allocate the
week's pool in proportion, then divide summed cost by summed quantity.

Scale design. The job logs are the large tables, and one nest program may hold a large
share of all laser runs. Row costs are linear in job time within a week, so the unit-cost
operators first reduce each log to one row per (program or part or product, week) with a
map-side partial aggregate, and only then join the nest, routing and standard-time
dimensions. The hot program collapses to a few rows per week before any shuffle, and the
log itself is never shuffled for a join. The per-job forms (``*_paired_rows``) exist for
the outputs that are defined per job; they join the log to the dimension and leave the
choice of broadcast or shuffle join (with skew splitting) to adaptive execution.

Tables keyed by week number have at most 54 rows, so they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcost.config import (BENDING, BENDING_CODE, LASER, LASER_CODE, NESTING,
                             UNATTRIBUTED, WELDING, DateRange)
from shopcost.functions.calendar import duration_s, kept_flag, range_rule, to_minutes, week_no
from shopcost.functions.money import extend, floor_quantity, pro_rata, repair_done_qty, sum0
from shopcost.functions.text import part_prefix, std_minutes

ITEM_COLUMN = {LASER: "program_id", BENDING: "part_no", WELDING: "parent_no"}
STATION_COLUMN = {LASER: "machine", BENDING: "machine", WELDING: "worker_id"}
POOL_COLUMN = {LASER: "laser_wage", NESTING: "nesting_wage", BENDING: "bending_wage",
               WELDING: "welding_wage"}


# ----------------------------------------------------------------------------- calendar

def job_weeks(log: DataFrame, process: str, rng: DateRange, legacy_minutes: bool = False
              ) -> DataFrame:
    """Week, duration and range membership of every row of one job log."""
    d = duration_s("start_ts", "end_ts")
    return log.select(
        F.lit(process).alias("process"), "log_id", week_no("start_ts").alias("week_no"),
        d.alias("duration_s"), to_minutes(d, legacy_minutes).alias("minutes"),
        kept_flag(process, "start_ts", "end_ts", rng).alias("kept"))


def kept_jobs(log: DataFrame, process: str, rng: DateRange) -> DataFrame:
    """Rows of a log inside the range, with ``week_no`` and ``duration_s`` added.

    The range test is a plain comparison on the scan columns, so it reaches the Parquet
    reader as a pushed filter.
    """
    return (log.filter(range_rule(process, "start_ts", "end_ts", rng))
            .withColumns({"week_no": week_no("start_ts"),
                          "duration_s": duration_s("start_ts", "end_ts")}))


def week_totals(kept: DataFrame, weight: str = "duration_s", name: str = "week_total"
                ) -> DataFrame:
    """One row per week with the summed weight: the denominator of the wage split."""
    return kept.groupBy("week_no").agg(F.sum(weight).alias(name))


def weekly_job_seconds(kept: DataFrame, process: str) -> DataFrame:
    """Kept jobs and summed job seconds per week for one process."""
    return (kept.groupBy("week_no")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("job_seconds"))
            .select(F.lit(process).alias("process"), "week_no", "jobs", "job_seconds"))


def weekly_wage_pools(wages: DataFrame) -> DataFrame:
    """The four wage pools per week, summed over the week's rows (0 when all are null)."""
    return (wages.filter(F.col("week_no").isNotNull()).groupBy("week_no")
            .agg(*[sum0(c).alias(c) for c in
                   ("nesting_wage", "laser_wage", "bending_wage", "welding_wage")]))


def week_pool(wages: DataFrame, process: str) -> DataFrame:
    """(week_no, pool) for one process; weeks without a wage row have no row."""
    return F.broadcast(weekly_wage_pools(wages)
                       .select("week_no", F.col(POOL_COLUMN[process]).alias("pool")))


def with_week_values(df: DataFrame, *weekly: DataFrame) -> DataFrame:
    """Attach per-week values (pool, totals, bills); bounded by the week count, broadcast."""
    for table in weekly:
        df = df.join(F.broadcast(table), "week_no", "left")
    return df


def unit_costs(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Sum quantity and cost per key and divide: a ratio of sums, not a mean of ratios."""
    return (facts.groupBy(*keys)
            .agg(F.sum("qty").cast("bigint").alias("qty"), sum0("cost").alias("allocated_cost"))
            .withColumn("unit_cost", F.try_divide(F.col("allocated_cost"), F.col("qty"))))


def routing_edges(routing: DataFrame, code: str) -> DataFrame:
    """Part-to-product edges of one process code; repeated edges are kept."""
    return (routing.filter(F.col("process_code") == code)
            .select(F.col("part_no").alias("edge_part"), F.col("parent_no").alias("edge_parent"),
                    "required_qty"))


def extend_by_routing(unit_rows: DataFrame, routing: DataFrame, code: str) -> DataFrame:
    """Pair each (part, product) row with its routing edges and scale by required parts.

    Null matches null; a row without an edge stays once with a null ``required_qty``.
    """
    edges = routing_edges(routing, code)
    cond = (unit_rows["part_no"].eqNullSafe(edges["edge_part"])
            & unit_rows["parent_no"].eqNullSafe(edges["edge_parent"]))
    return (unit_rows.join(edges, cond, "left").drop("edge_part", "edge_parent")
            .withColumn("extended_cost", extend("unit_cost", "required_qty")))


def _label_unattributed(df: DataFrame) -> DataFrame:
    no_part = F.col("part_no").isNull()
    return df.withColumns({
        "part_no": F.when(no_part, F.lit(UNATTRIBUTED)).otherwise(F.col("part_no")),
        "parent_no": F.when(no_part, F.lit(UNATTRIBUTED)).otherwise(F.col("parent_no"))})


# ----------------------------------------------------------------------------- laser

def nest_program_totals(nest: DataFrame) -> DataFrame:
    """Pieces laid out per program: raw sum (nulls as 0) and the divisor used (at least 1)."""
    return (nest.groupBy("program_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("nest_qty"), F.lit(0)).cast("bigint").alias("raw_total"))
            .withColumn("split_total", floor_quantity("raw_total")))


def program_parts(nest: DataFrame, routing: DataFrame, code: str = LASER_CODE) -> DataFrame:
    """Each nest line with its products and the program's piece total.

    A part under two products appears twice at its full share; a missing product is the
    part number up to its first hyphen. ``q`` is the nest quantity raised to at least 1,
    ``split_total`` the program's raw total raised to at least 1.
    """
    edges = routing_edges(routing, code)
    lines = nest.select("program_id", "part_no", "nest_qty")
    paired = lines.join(edges, lines["part_no"].eqNullSafe(edges["edge_part"]), "left")
    totals = nest_program_totals(nest).select(F.col("program_id").alias("total_program"),
                                              "split_total")
    paired = paired.join(totals, paired["program_id"].eqNullSafe(totals["total_program"]),
                         "left")
    return paired.select(
        F.col("program_id").alias("pp_program"), "part_no",
        F.coalesce(F.col("edge_parent"), part_prefix("part_no")).alias("parent_no"),
        floor_quantity("nest_qty").alias("q"), "split_total")


#: Runs of one program that are joined with its parts in one task
RUNS_AT_ONCE = 20_000


def _in_pieces(jobs: DataFrame, parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both with ``piece``, which divides the runs of busy programs and repeats their parts for each."""
    busy = F.broadcast(jobs.groupBy(F.col("program_id").alias("busy")).agg(
        F.ceil(F.count("*") / RUNS_AT_ONCE).cast("int").alias("pieces")).where("pieces > 1"))
    pieces = F.coalesce("pieces", F.lit(1))
    jobs = jobs.join(busy, jobs["program_id"].eqNullSafe(busy["busy"]), "left").withColumn(
        "piece", F.pmod(F.xxhash64("log_id", "start_ts"), pieces).cast("int"))
    parts = parts.join(busy, parts["pp_program"].eqNullSafe(busy["busy"]), "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), pieces - 1)))
    return jobs.drop("busy", "pieces"), parts.drop("busy", "pieces")


def _attach_program_parts(jobs: DataFrame, parts: DataFrame) -> DataFrame:
    """Left join on program (null-safe), then the 'None' label and the default shares.

    Each program has many parts, so rows are dealt to all shuffle partitions: adaptive execution
    would merge partitions by the size before the join, and tasks would grow with the logs.
    """
    if "piece" not in jobs.columns:
        jobs, parts = jobs.withColumn("piece", F.lit(0)), parts.withColumn("piece", F.lit(0))
    at = F.struct(F.col("program_id"), F.col("piece"))
    n = int(jobs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    jobs = jobs.withColumn("at", at).repartition(n, "at")
    parts = parts.withColumn("at", F.struct(F.col("pp_program").alias("program_id"), F.col("piece"))).drop("piece")
    joined = _label_unattributed(jobs.join(parts, "at", "left").drop("pp_program", "at", "piece"))
    return joined.withColumns({"q": F.coalesce(F.col("q"), F.lit(1)).cast("bigint"),
                               "split_total": F.coalesce(F.col("split_total"), F.lit(1))})


def laser_program_weeks(kept: DataFrame) -> DataFrame:
    """One row per (program, week): runs and summed run seconds. The hot-program reducer."""
    return (kept.groupBy("program_id", "week_no")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("job_s")))


def laser_program_facts(kept: DataFrame, nest: DataFrame, routing: DataFrame) -> DataFrame:
    """(program, week, part, product) rows: pieces and allocated seconds, summed over runs."""
    return program_week_facts(laser_program_weeks(kept), nest, routing)


def program_week_facts(pw: DataFrame, nest: DataFrame, routing: DataFrame) -> DataFrame:
    """Fan (program, week, jobs, job_s) rows out to the program's parts and products."""
    joined = _attach_program_parts(pw, program_parts(nest, routing))
    return joined.select(
        "program_id", "week_no", "part_no", "parent_no", "jobs",
        (F.col("jobs") * F.col("q")).alias("qty"),
        (F.col("job_s") * F.col("q") / F.col("split_total")).alias("alloc_s"))


def laser_facts(kept: DataFrame, nest: DataFrame, routing: DataFrame,
                program_weeks: DataFrame | None = None) -> DataFrame:
    """(week, part, product) rows with pieces and allocated seconds.

    ``program_weeks`` may supply the log already reduced by ``laser_program_weeks``.
    """
    pw = program_weeks if program_weeks is not None else laser_program_weeks(kept)
    return (program_week_facts(pw, nest, routing)
            .groupBy("week_no", "part_no", "parent_no")
            .agg(F.sum("qty").alias("qty"), F.sum("alloc_s").alias("alloc_s")))


def costed(facts: DataFrame, kept: DataFrame, wages: DataFrame, process: str,
           weight: str, totals: DataFrame | None = None) -> DataFrame:
    """Add ``cost = pool * weight / week_total`` to weekly facts."""
    if totals is None:
        totals = week_totals(kept)
    out = with_week_values(facts, totals, week_pool(wages, process))
    return out.withColumn("cost", pro_rata("pool", weight, "week_total"))


def laser_paired_rows(kept: DataFrame, nest: DataFrame, routing: DataFrame, wages: DataFrame,
                      process: str = LASER) -> DataFrame:
    """One row per run, nest line and product edge, with its time share and cost."""
    joined = _attach_program_parts(*_in_pieces(kept, program_parts(nest, routing)))
    joined = joined.withColumn("allocated_s",
                               F.col("duration_s") * F.col("q") / F.col("split_total"))
    joined = with_week_values(joined, week_totals(kept), week_pool(wages, process))
    return joined.withColumn("cost", pro_rata("pool", "allocated_s", "week_total"))


def laser_allocated_rows(kept, nest, routing, wages, process: str = LASER) -> DataFrame:
    rows = laser_paired_rows(kept, nest, routing, wages, process)
    return (rows.groupBy("log_id", "part_no", "parent_no", "week_no")
            .agg(F.sum("q").cast("bigint").alias("qty"), F.sum("allocated_s").alias("allocated_s"),
                 sum0("cost").alias("allocated_cost"))
            .select("log_id", "part_no", "parent_no", "week_no", "qty", "allocated_s",
                    "allocated_cost"))


def laser_costed_facts(kept, nest, routing, wages, process: str = LASER) -> DataFrame:
    return costed(laser_facts(kept, nest, routing), kept, wages, process, "alloc_s")


def laser_unit_cost(kept, nest, routing, wages, process: str = LASER) -> DataFrame:
    """Laser (or nesting) labour per piece for each (part, product) over the range."""
    return unit_costs(laser_costed_facts(kept, nest, routing, wages, process),
                      ["part_no", "parent_no"])


# ----------------------------------------------------------------------------- bending

def bending_part_weeks(kept: DataFrame) -> DataFrame:
    """One row per (part, week): jobs, seconds and the pieces split by repair case."""
    done = F.col("done_qty")
    return (kept.groupBy("part_no", "week_no")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("job_s"),
                 F.sum(F.when(done != 0, done)).alias("qty_nonzero"),
                 F.count(F.when(done == 0, F.lit(1))).alias("zero_jobs"),
                 F.count(done).alias("counted_jobs")))


def _attach_bending_edges(df: DataFrame, routing: DataFrame) -> DataFrame:
    edges = routing_edges(routing, BENDING_CODE)
    joined = df.join(edges, df["part_no"].eqNullSafe(edges["edge_part"]), "left")
    return joined.withColumn(
        "parent_no", F.coalesce(F.col("edge_parent"), part_prefix("part_no"))
    ).drop("edge_part", "edge_parent")


def bending_facts(kept: DataFrame, routing: DataFrame, part_weeks: DataFrame | None = None
                  ) -> DataFrame:
    """(week, part, product) rows: repaired pieces and job seconds, edges fanned out.

    A zero count is repaired from the edge's required quantity, so the per-part weekly
    aggregate keeps zero jobs apart until the edge is known.
    """
    pw = part_weeks if part_weeks is not None else bending_part_weeks(kept)
    joined = _attach_bending_edges(pw, routing)
    qty = F.when(F.col("counted_jobs") > 0,
                 F.coalesce(F.col("qty_nonzero"), F.lit(0))
                 + F.col("zero_jobs") * floor_quantity("required_qty"))
    return (joined.withColumn("qty", qty)
            .groupBy("week_no", "part_no", "parent_no")
            .agg(F.sum("qty").alias("qty"), F.sum("job_s").alias("job_s"),
                 F.sum("jobs").alias("jobs")))


def bending_costed_facts(kept, routing, wages) -> DataFrame:
    return costed(bending_facts(kept, routing), kept, wages, BENDING, "job_s")


def bending_unit_cost(kept, routing, wages) -> DataFrame:
    facts = bending_costed_facts(kept, routing, wages)
    facts = facts.filter(F.col("part_no").isNotNull() & F.col("parent_no").isNotNull())
    return unit_costs(facts, ["part_no", "parent_no"])


def bending_paired_rows(kept, routing, wages) -> DataFrame:
    """One row per job and product edge, with repaired quantity and cost."""
    joined = _attach_bending_edges(kept, routing)
    joined = joined.withColumn("q", repair_done_qty("done_qty", "required_qty"))
    joined = with_week_values(joined, week_totals(kept), week_pool(wages, BENDING))
    return joined.withColumn("cost", pro_rata("pool", "duration_s", "week_total"))


def bending_allocated_rows(kept, routing, wages) -> DataFrame:
    rows = bending_paired_rows(kept, routing, wages)
    return (rows.groupBy("log_id", "parent_no", "part_no", "week_no", "duration_s")
            .agg(F.sum("q").cast("bigint").alias("qty"), sum0("cost").alias("allocated_cost"))
            .select("log_id", "parent_no", "part_no", "week_no", "duration_s", "qty",
                    "allocated_cost"))


# ----------------------------------------------------------------------------- welding

def parsed_std_times(std_times: DataFrame) -> DataFrame:
    from shopcost.functions.text import std_minutes_valid
    return std_times.select("parent_no", "std_time",
                            std_minutes("std_time").alias("std_minutes"),
                            std_minutes_valid("std_time").alias("valid"))


def productive_welding(kept: DataFrame) -> DataFrame:
    """Kept welding jobs that produced at least one unit."""
    return kept.filter(F.col("done_qty") >= 1)


def _std_rows(std_times: DataFrame, minutes: DataFrame | None = None) -> DataFrame:
    """(std_parent, m) per standard-time row; ``minutes`` may supply learned values."""
    if minutes is not None:
        return minutes
    return std_times.select(F.col("parent_no").alias("std_parent"),
                            std_minutes("std_time").alias("m"))


def welding_parent_weeks(productive: DataFrame) -> DataFrame:
    """One row per (product, week): productive jobs and units done."""
    return (productive.groupBy("parent_no", "week_no")
            .agg(F.count(F.lit(1)).alias("jobs"), F.sum("done_qty").alias("done")))


def welding_facts(productive: DataFrame, std_times: DataFrame,
                  minutes: DataFrame | None = None, parent_weeks: DataFrame | None = None
                  ) -> DataFrame:
    """(week, product) rows: paired rows, units and standard minutes ``s``.

    A product listed twice in the standard times counts each job twice.
    """
    pw = parent_weeks if parent_weeks is not None else welding_parent_weeks(productive)
    std = _std_rows(std_times, minutes)
    joined = pw.join(std, pw["parent_no"].eqNullSafe(std["std_parent"]), "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    return (joined.groupBy("week_no", "parent_no")
            .agg(F.sum("jobs").alias("rows"), F.sum("done").alias("qty"),
                 F.sum(m * F.col("done")).alias("s")))


def welding_costed_facts(productive, std_times, wages, minutes=None, parent_weeks=None
                         ) -> DataFrame:
    facts = welding_facts(productive, std_times, minutes, parent_weeks)
    totals = week_totals(facts, "s")
    return costed(facts, productive, wages, WELDING, "s", totals)


def welding_unit_cost(productive, std_times, wages, minutes=None) -> DataFrame:
    facts = welding_costed_facts(productive, std_times, wages, minutes)
    return unit_costs(facts.filter(F.col("parent_no").isNotNull()), ["parent_no"])


def weekly_welding_std_minutes(productive, std_times) -> DataFrame:
    facts = welding_facts(productive, std_times)
    return (facts.groupBy("week_no")
            .agg(F.sum("rows").cast("bigint").alias("rows"),
                 F.sum("s").cast("bigint").alias("std_minutes")))


def welding_allocated_rows(productive, std_times, wages) -> DataFrame:
    """One row per productive job: its standard minutes and its share of the week's pool."""
    std = (_std_rows(std_times).groupBy("std_parent").agg(F.sum("m").alias("m_sum")))
    joined = productive.join(std, productive["parent_no"].eqNullSafe(std["std_parent"]), "left")
    joined = joined.withColumn("std_minutes",
                               (F.coalesce(F.col("m_sum"), F.lit(0)) * F.col("done_qty"))
                               .cast("bigint"))
    totals = week_totals(welding_facts(productive, std_times), "s")
    joined = with_week_values(joined, totals, week_pool(wages, WELDING))
    return joined.select(
        "log_id", "parent_no", "week_no", "done_qty", "std_minutes",
        F.coalesce(pro_rata("pool", "std_minutes", "week_total"), F.lit(0.0))
        .alias("allocated_cost"))


def latest_job(kept: DataFrame) -> DataFrame:
    """The kept job with the greatest start, ties broken by the greatest log id.

    A single global aggregate: each partition keeps its own latest row before the merge.
    """
    best = kept.agg(F.max_by(F.struct("log_id", "parent_no", "start_ts", "week_no"),
                             F.struct("start_ts", "log_id")).alias("j"))
    return best.select("j.log_id", "j.parent_no", "j.start_ts", "j.week_no") \
        .filter(F.col("log_id").isNotNull())


def welding_single_period_cost(productive, std_times, wages, legacy: bool = False
                               ) -> DataFrame:
    """Welding unit cost with the whole range as one period and one week's pool.

    ``S`` covers every productive row and the pool is the welding wage of the week of the
    latest productive job. ``legacy`` reproduces the as-written rule that took that week's
    standard-minute total as the pool.
    """
    facts = welding_facts(productive, std_times)
    total_s = facts.agg(F.sum("s")).scalar()
    latest_week = latest_job(productive).select("week_no").scalar()
    if legacy:
        pool = facts.filter(F.col("week_no") == latest_week).agg(F.sum("s")).scalar()
    else:
        pool = (weekly_wage_pools(wages).filter(F.col("week_no") == latest_week)
                .select("welding_wage").scalar())
    per_parent = (facts.filter(F.col("parent_no").isNotNull()).groupBy("parent_no")
                  .agg(F.sum("qty").cast("bigint").alias("qty"), F.sum("s").alias("s")))
    return (per_parent
            .withColumn("allocated_cost",
                        F.coalesce(F.try_divide(pool * F.col("s"), total_s), F.lit(0.0)))
            .withColumn("unit_cost", F.try_divide(F.col("allocated_cost"), F.col("qty")))
            .select("parent_no", "qty", "allocated_cost", "unit_cost"))


def welding_paired_rows(productive, std_times) -> DataFrame:
    """One row per productive job and standard-time row, with minutes ``s``."""
    std = _std_rows(std_times)
    joined = productive.join(std, productive["parent_no"].eqNullSafe(std["std_parent"]), "left")
    return joined.withColumn("s", F.coalesce(F.col("m"), F.lit(0)) * F.col("done_qty"))


# ----------------------------------------------------------------------------- all processes

def labour_costed_facts(laser_kept, bending_kept, welding_productive, nest, routing,
                        std_times, wages, minutes=None) -> dict[str, DataFrame]:
    """Costed weekly facts per process: week_no, part_no, parent_no, qty, cost."""
    keep = ["week_no", "part_no", "parent_no", "qty", "cost"]
    welding = welding_costed_facts(welding_productive, std_times, wages, minutes) \
        .withColumn("part_no", F.col("parent_no"))
    return {
        LASER: laser_costed_facts(laser_kept, nest, routing, wages, LASER).select(*keep),
        NESTING: laser_costed_facts(laser_kept, nest, routing, wages, NESTING).select(*keep),
        BENDING: bending_costed_facts(bending_kept, routing, wages).select(*keep),
        WELDING: welding.select(*keep),
    }


def weekly_unit_costs(facts: dict[str, DataFrame]) -> DataFrame:
    """Per (week, process, part, product) unit labour cost; the weekly cost history rows.

    Each process's facts hold one row per week, part and product, so nothing is added up again.
    """
    attributed = F.col("part_no").isNotNull() & F.col("parent_no").isNotNull()
    return stack([f.filter(attributed).select(
        "week_no", F.lit(p).alias("process"), "part_no", "parent_no", F.col("qty").cast("bigint").alias("qty"),
        F.coalesce("cost", F.lit(0.0)).alias("allocated_cost")) for p, f in facts.items()]).withColumn(
        "unit_cost", F.try_divide("allocated_cost", "qty"))


def stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def tag(df: DataFrame, process: str) -> DataFrame:
    return df.select(F.lit(process).alias("process"), "*")


def col_or_null(name: str, dtype: str) -> Column:
    return F.lit(None).cast(dtype).alias(name)
