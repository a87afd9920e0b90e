"""The batch pipeline around costing: load, check, export, run weekly and publish.

Each job takes the session, the folder of plant tables and, optionally, where to write.
Without a destination the job writes below the shared folder of the cluster
(``spark.checkpoint.dir``). Every job returns its result read back from what it wrote.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from shopcost.config import BENDING, LASER, REPORTING_YEAR_2025, WELDING, DateRange
from shopcost.functions.calendar import duration_s, kept_flag, range_rule, week_no
from shopcost.plans.run import CostingRun
from shopcost.sources import commits, joblogs
from shopcost.sources.sinks import output_path, read_report, write_report
from shopcost.sources.tables import load_inputs, read_table

# ----------------------------------------------------------------------------- ingest


def ingest_job_logs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load the three job logs into the store partitioned by process and week, incrementally.

    Each run loads only the log_ids above the last committed one of each log, and anew the weeks whose
    earlier rows changed. It commits them as one run; rerunning after a stop neither loses nor repeats rows.
    """
    store = store or output_path(spark, "job_store", folder)
    joblogs.load_logs(spark, folder, store)
    return joblogs.read_store(spark, store)


# ----------------------------------------------------------------------------- validation

MAX_JOB_SECONDS = 86400

#: Everything a job row holds besides its log_id; rows alike in all of it are re-sent records.
REPEAT_KEYS = ["process", "station", "item", "start_ts", "end_ts", "done_qty", "other_qty"]


def known_items(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (process, item) values that the lookup tables know."""
    nest = read_table(spark, folder, "nest_lines")
    routing = read_table(spark, folder, "routing_bom")
    material = read_table(spark, folder, "material_bom")
    items = [(LASER, nest["program_id"]), (BENDING, routing["part_no"]),
             (WELDING, routing["parent_no"]), (WELDING, material["parent_no"])]
    known = None
    for (process, item), table in zip(items, (nest, routing, routing, material), strict=True):
        part = table.select(F.lit(process).alias("process"), item.alias("item"))
        known = part if known is None else known.unionByName(part)
    return known.where("item is not null").distinct()


def with_reasons(rows: DataFrame, known: DataFrame, rng: DateRange = REPORTING_YEAR_2025) -> DataFrame:
    """Store-shaped job rows with ``reasons``, an array of the faults each row has by itself.

    Known items are distinct before the join, so no row is multiplied. Works on streams as well.
    """
    rows = rows.join(known.withColumn("is_known", F.lit(True)), ["process", "item"], "left")
    kept = F.lit(False)
    for process in joblogs.PROCESSES:
        kept |= (F.col("process") == process) & kept_flag(process, "start_ts", "end_ts", rng)
    checks: dict[str, Column] = {
        "open": F.col("end_ts").isNull(),
        "negative": F.col("end_ts") < F.col("start_ts"),
        "long": duration_s("start_ts", "end_ts") > MAX_JOB_SECONDS,
        "quantity": F.col("done_qty").isNull() | (F.col("done_qty") < 0),
        "unknown": F.col("is_known").isNull(),
        "outside": ~kept,
    }
    reasons = F.array(*[F.when(check, F.lit(name)) for name, check in checks.items()])
    return rows.select(*joblogs.STORE_COLUMNS, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def _alike(rows: DataFrame) -> tuple[Column, Column]:
    """96 bits of hashes that only rows alike share, which travel in place of all their columns.

    Hashes skip nulls, so each value goes with the number of its column.
    """
    values = [F.struct(F.lit(k), rows[c]) for k, c in enumerate(REPEAT_KEYS)]
    return F.xxhash64(*values), F.hash(*values)


def with_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` with ``repeat``: whether a row with a smaller log_id equals it in all else.

    Missing values count as equal. Only rows that occur more than once are joined back, one entry
    for each, so a row repeated very often is neither gathered in one task nor paired with itself.
    """
    long_hash, short_hash = _alike(rows)
    first = rows.groupBy(long_hash.alias("alike"), short_hash.alias("too")).agg(
        F.min("log_id").alias("first_id"), F.max("log_id").alias("last_id")).where("first_id < last_id")
    # The hashes are made in the condition, as columns of their own would widen each shuffled row
    return (rows.join(first, (long_hash == first["alike"]) & (short_hash == first["too"]), "left")
            .withColumn("repeat", F.coalesce(F.col("log_id") > F.col("first_id"), F.lit(False)))
            .drop("alike", "too", "first_id", "last_id"))


def all_reasons() -> Column:
    """The reasons of a row, with ``repeat`` as one of them."""
    return F.when(F.col("repeat"), F.array_append("reasons", F.lit("repeat"))).otherwise(F.col("reasons"))


def validate_job_logs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantine faulty job rows with their reasons and write the clean rows apart.

    Writes ``quarantine`` (store-shaped rows plus reason, one row per reason) and ``clean``
    (store-shaped rows with no reason), both partitioned by process. Returns the
    (process, log_id, reason) rows read back from the quarantine table.
    """
    out = out or output_path(spark, "validation", folder)
    logs = [joblogs.store_rows(log, process) for process, log in joblogs.read_logs(spark, folder).items()]
    rows = with_repeats(with_reasons(reduce(DataFrame.unionByName, logs), known_items(spark, folder)))
    judged = rows.withColumn("reasons", all_reasons()).drop("repeat").checkpoint()  # written in two parts
    quarantine = judged.select(*joblogs.STORE_COLUMNS, F.explode("reasons").alias("reason"))
    quarantine.write.mode("overwrite").partitionBy("process").parquet(f"{out}/quarantine")
    judged.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").partitionBy(
        "process").parquet(f"{out}/clean")
    return (spark.read.schema(quarantine.schema).parquet(f"{out}/quarantine")
            .select("process", "log_id", "reason"))


# ----------------------------------------------------------------------------- export

EXPORT_SCHEMA = StructType([
    StructField("log_id", joblogs.STORE_SCHEMA["log_id"].dataType),
    StructField("start_ts", joblogs.STORE_SCHEMA["start_ts"].dataType),
    StructField("end_ts", joblogs.STORE_SCHEMA["end_ts"].dataType),
    StructField("duration_s", DoubleType()), StructField("item", StringType()),
    StructField("done_qty", joblogs.STORE_SCHEMA["done_qty"].dataType),
    StructField("week_no", joblogs.STORE_SCHEMA["week_no"].dataType)])


def export_rows(log: DataFrame, process: str, rng: DateRange = REPORTING_YEAR_2025
                ) -> DataFrame:
    """Kept rows of one log with week, duration and item; nothing is repaired."""
    return (log.filter(range_rule(process, "start_ts", "end_ts", rng))
            .select("log_id", "start_ts", "end_ts",
                    duration_s("start_ts", "end_ts").alias("duration_s"),
                    F.col(joblogs.ITEM[process]).alias("item"), "done_qty",
                    week_no("start_ts").alias("week_no")))


def job_detail_export(spark: SparkSession, folder: str, out: str | None = None,
                      files_per_week: int | None = None) -> DataFrame:
    """Export the kept job rows of each process, one CSV folder per process by week.

    Rows are range-partitioned on (week, start, log_id) and sorted inside each task, so
    a week may span several files, each in order and numbered in order; a busy week is
    never forced into one task.
    """
    out = out or output_path(spark, "job_detail", folder)
    frames = []
    for process, log in joblogs.read_logs(spark, folder).items():
        rows = export_rows(log, process)
        n = files_per_week or int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = (rows.repartitionByRange(n, "week_no", "start_ts", "log_id")
                   .sortWithinPartitions("week_no", "start_ts", "log_id"))
        path = f"{out}/{process}"
        write_report(ordered, path, partition_by=["week_no"])
        frames.append(read_report(spark, path, EXPORT_SCHEMA)
                      .select(F.lit(process).alias("process"), "log_id", "week_no", "start_ts",
                              "end_ts", "duration_s", "item", "done_qty"))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


# ----------------------------------------------------------------------------- weekly run

WEEKLY_COSTS = ("week_no int, process string, part_no string, parent_no string, qty bigint, "
                "allocated_cost double, unit_cost double")


def weekly_cost_run(spark: SparkSession, folder: str, history: str | None = None,
                    weeks: list[int] | None = None, weeks_at_once: int = 27) -> DataFrame:
    """Upsert per-week unit labour costs into the cost history.

    Each run costs the weeks whose job rows were added, changed or removed since the last one, and
    those named in ``weeks`` (after a change of wages, say). A manifest of the log files tells which
    weeks these are, so a run without changes reads no job rows, and others read only files with
    rows of these weeks.

    Weeks are costed and committed ``weeks_at_once``, earliest first, and a stopped run is taken up
    at the first week not committed. The rows go to a folder of their own, and one marker then says
    which folder holds each week, so a week without rows left disappears.
    """
    history = history or output_path(spark, "cost_history", folder)
    last = commits.last_marker(spark, f"{history}/_commits") or {}
    holders, costed = last.get("weeks", {}), last.get("costed", {})
    manifest = joblogs.file_manifest(spark, folder, f"{history}/manifest")
    now = joblogs.week_digests(manifest)
    changed = set().union(*joblogs.changed_weeks(now, costed).values()) | {str(w) for w in weeks or []}
    touched = sorted(changed - {"None"}, key=int)

    inputs = load_inputs(spark, folder)
    for at in range(0, len(touched), weeks_at_once):
        group = set(touched[at:at + weeks_at_once])
        logs = {t: joblogs.rows_of_weeks(spark, manifest, p, group) for p, t in joblogs.LOG_TABLE.items()}
        run = commits.new_run_id()
        CostingRun(spark, replace(inputs, **logs)).weekly_cost_rows.write.partitionBy("week_no").parquet(
            f"{history}/data/run={run}")
        written = {n.split("=", 1)[1] for n in commits.list_names(spark, f"{history}/data/run={run}")
                   if n.startswith("week_no=") and "__HIVE_DEFAULT" not in n}
        holders = {w: r for w, r in holders.items() if w not in group} | {w: run for w in written}
        costed = {p: {w: d for w, d in costed.get(p, {}).items() if w not in group}
                  | {w: d for w, d in now[p].items() if w in group} for p in now}
        commits.write_marker(spark, f"{history}/_commits", f"{run}.json", {"weeks": holders, "costed": costed})
    if not holders:
        return spark.createDataFrame([], WEEKLY_COSTS)
    current = F.lit(False)
    for run in sorted(set(holders.values())):
        current |= (F.col("run") == run) & F.col("week_no").isin([int(w) for w, r in holders.items() if r == run])
    return spark.read.schema(f"{WEEKLY_COSTS}, run string").parquet(f"{history}/data").filter(current).drop("run")


# ----------------------------------------------------------------------------- publish

SHEET_KEYS = ["parent_no", "parent_category"]


def _current_version(spark: SparkSession, table: str) -> str | None:
    last = commits.last_marker(spark, f"{table}/_versions")
    return last["path"] if last else None


def read_standing(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current version of a standing table (empty before the first publish)."""
    path = _current_version(spark, table)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of a standing table and make it current atomically."""
    run = commits.new_run_id()
    path = f"{table.rstrip('/')}/v-{run}"
    df.write.mode("errorifexists").parquet(path)
    commits.write_marker(spark, f"{table}/_versions", f"{run}.json", {"path": path})
    return spark.read.schema(df.schema).parquet(path)


def merge_by_key(spark: SparkSession, rows: DataFrame, table: str, keys: list[str]
                 ) -> DataFrame:
    """Merge ``rows`` into a standing table: same keys replaced, other keys kept.

    The merged table is written as a new version folder and becomes current only when
    its marker is committed, so a failed run leaves the table as it was.
    """
    old = read_standing(spark, table, rows.schema)
    cond = None
    for k in keys:
        c = old[k].eqNullSafe(rows[k])
        cond = c if cond is None else cond & c
    kept = old.join(rows, cond, "left_anti")
    return publish(spark, kept.unionByName(rows), table)


def cost_sheet_merge(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Publish the cost sheet into the standing cost table by (parent_no, parent_category)."""
    table = table or output_path(spark, "standing_cost_sheet", folder)
    sheet = CostingRun.load(spark, folder).cost_sheet.checkpoint()  # read twice by the merge
    return merge_by_key(spark, sheet, table, SHEET_KEYS)
