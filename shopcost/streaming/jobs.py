"""Structured Streaming versions of the job-log jobs: rows are processed as they arrive.

Every query keeps a checkpoint, so a restart resumes where it stopped, and ends with the
same result as the batch job over the whole tables. The functions here run each query with
``trigger(availableNow=True)``: they process everything that has arrived and stop, which is
how a scheduled incremental job runs; pass ``trigger={"processingTime": "1 minute"}`` and
``wait=False`` to keep a query running.

Late rows are never dropped: running totals are keyed by week without a watermark, which
is bounded state (one entry per process and week, or per program and week).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from shopcost.config import LASER, REPORTING_YEAR_2025
from shopcost.functions.calendar import duration_s, range_rule, week_no
from shopcost.operators import labour as lb
from shopcost.plans import pipelines
from shopcost.sources import commits, joblogs
from shopcost.sources.sinks import output_path
from shopcost.sources.tables import SCHEMAS, conform, read_table

AVAILABLE_NOW = {"availableNow": True}


def log_stream(spark: SparkSession, folder: str, process: str) -> DataFrame:
    """A job log as a stream: the ``<log>.parquet`` file or folder of ``folder``.

    New files landing in a log folder are picked up by later triggers, in arrival order.
    """
    table = joblogs.LOG_TABLE[process]
    path = f"{folder.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(SCHEMAS[table])
    fs, hpath = commits._fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)
    return conform(stream, table)


def _run(writer, trigger: dict, wait: bool):
    query = writer.trigger(**trigger).start()
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _stack(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ----------------------------------------------------------------------------- ingest

def stream_job_ingest(spark: SparkSession, folder: str, store: str | None = None,
                      trigger: dict = AVAILABLE_NOW, wait: bool = True) -> DataFrame:
    """Append arriving job rows to the store partitioned by process and week_no.

    The file sink commits each micro-batch in its own log, so readers see each source row
    exactly once across restarts; late rows land in the partition of their start week.
    """
    store = store or output_path(spark, "job_store_stream", folder)
    rows = _stack([joblogs.store_rows(log_stream(spark, folder, p), p)
                   for p in joblogs.PROCESSES])
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("process", "week_no")
              .option("checkpointLocation", f"{store}/_checkpoint").option("path", f"{store}/data"))
    _run(writer, trigger, wait)
    return spark.read.schema(joblogs.STORE_SCHEMA).parquet(f"{store}/data") \
        .select(*joblogs.STORE_COLUMNS)


# ----------------------------------------------------------------------------- weekly time

def _kept_stream(spark: SparkSession, folder: str, process: str) -> DataFrame:
    log = log_stream(spark, folder, process)
    return (log.filter(range_rule(process, "start_ts", "end_ts", REPORTING_YEAR_2025))
            .withColumns({"week_no": week_no("start_ts"),
                          "duration_s": duration_s("start_ts", "end_ts")}))


def stream_weekly_job_seconds(spark: SparkSession, folder: str, out: str | None = None,
                              trigger: dict = AVAILABLE_NOW, wait: bool = True) -> DataFrame:
    """Running jobs and job seconds per (process, week), updated by late rows too.

    Each micro-batch emits the weeks it changed, which are merged into the result table by
    key; a replayed batch merges the same values again.
    """
    out = out or output_path(spark, "weekly_job_seconds_stream", folder)
    kept = _stack([_kept_stream(spark, folder, p)
                   .select(F.lit(p).alias("process"), "week_no", "duration_s")
                   for p in joblogs.PROCESSES])
    totals = (kept.groupBy("process", "week_no")
              .agg(F.count(F.lit(1)).alias("jobs"), F.sum("duration_s").alias("job_seconds")))
    table = f"{out}/result"

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the merge reads it twice
        pipelines.merge_by_key(batch.sparkSession, batch, table, ["process", "week_no"])
        batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    _run(writer, trigger, wait)
    schema = StructType([StructField("process", StringType()),
                         totals.schema["week_no"], StructField("jobs", LongType()),
                         totals.schema["job_seconds"]])
    return pipelines.read_standing(spark, table, schema)


# ----------------------------------------------------------------------------- laser cost

def stream_laser_unit_cost(spark: SparkSession, folder: str, out: str | None = None,
                           trigger: dict = AVAILABLE_NOW, wait: bool = True) -> DataFrame:
    """Laser unit cost per (part, product), re-costed as runs stream in.

    The stream keeps one running row per (program, week): runs and run seconds. Each
    micro-batch merges the changed rows into that table and re-costs from it, so a late
    run changes its week's total time and every row of the week is re-costed. The nest,
    routing and wage tables are static.
    """
    out = out or output_path(spark, "laser_unit_cost_stream", folder)
    nest = read_table(spark, folder, "nest_lines")
    routing = read_table(spark, folder, "routing_bom")
    wages = read_table(spark, folder, "wage_weeks")
    program_weeks = lb.laser_program_weeks(_kept_stream(spark, folder, LASER))
    state_table, result_table = f"{out}/program_weeks", f"{out}/result"

    def recost(batch: DataFrame, batch_id: int) -> None:
        s, batch = batch.sparkSession, batch.persist()  # the merge reads it twice
        pw = pipelines.merge_by_key(s, batch, state_table, ["program_id", "week_no"])
        batch.unpersist()
        facts = (lb.program_week_facts(pw, nest, routing)
                 .groupBy("week_no", "part_no", "parent_no")
                 .agg(F.sum("qty").alias("qty"), F.sum("alloc_s").alias("alloc_s")))
        totals = lb.week_totals(pw, "job_s")
        costed = lb.costed(facts, pw, wages, LASER, "alloc_s", totals)
        pipelines.publish(s, lb.unit_costs(costed, ["part_no", "parent_no"])
                          .select("part_no", "parent_no", "qty", "allocated_cost", "unit_cost"),
                          result_table)

    writer = (program_weeks.writeStream.outputMode("update").foreachBatch(recost)
              .option("checkpointLocation", f"{out}/_checkpoint"))
    _run(writer, trigger, wait)
    schema = StructType([StructField("part_no", StringType()),
                         StructField("parent_no", StringType()),
                         StructField("qty", LongType()),
                         StructField("allocated_cost", DoubleType()),
                         StructField("unit_cost", DoubleType())])
    return pipelines.read_standing(spark, result_table, schema)


# ----------------------------------------------------------------------------- validation

FIRST_SEEN = StructType([*joblogs.STORE_SCHEMA.fields, StructField("batch", LongType()),
                         StructField("week", LongType())])
REASON_SCHEMA = StructType([StructField("process", StringType()), StructField("log_id", LongType()),
                            StructField("reason", StringType())])


def stream_job_validation(spark: SparkSession, folder: str, out: str | None = None,
                          trigger: dict = AVAILABLE_NOW, wait: bool = True) -> DataFrame:
    """Quarantine faulty job rows with their reasons as they stream in.

    Rows that repeat each other start at the same time, so ``first_seen`` keeps the first of them
    by week, and a batch reads back only the weeks that its own rows start in. When a row with a
    smaller log_id arrives later, the one that was first until then is reported too, as in the
    batch job. Each batch writes folders of its own, which a repeated batch replaces.
    """
    out = out or output_path(spark, "validation_stream", folder)
    first_seen = f"{out}/first_seen"
    rows = pipelines.with_reasons(_stack([joblogs.store_rows(log_stream(spark, folder, p), p)
                                          for p in joblogs.PROCESSES]), pipelines.known_items(spark, folder))
    rows = rows.withColumns({"week": F.coalesce(F.col("week_no").cast("long"), F.lit(-1)), "new": F.lit(True)})

    def judge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        seen = batch = batch.persist()
        if commits.exists(s, first_seen):
            weeks = [r["week"] for r in batch.select("week").distinct().collect()]
            earlier = s.read.schema(FIRST_SEEN).parquet(first_seen).where(
                (F.col("batch") < batch_id) & F.col("week").isin(weeks))
            seen = batch.unionByName(
                earlier.groupBy(*pipelines.REPEAT_KEYS, "week_no", "week").agg(F.min("log_id").alias("log_id"))
                .withColumns({"new": F.lit(False), "reasons": F.array().cast("array<string>")}))
        judged = pipelines.with_repeats(seen).persist()
        (judged.select(*joblogs.STORE_COLUMNS, F.explode(pipelines.all_reasons()).alias("reason"))
         .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}"))
        (judged.where("new and not repeat").select(*joblogs.STORE_COLUMNS, "week")
         .write.mode("overwrite").option("compression", "zstd").partitionBy("week")
         .parquet(f"{first_seen}/batch={batch_id}"))
        judged.unpersist()
        batch.unpersist()

    _run(rows.writeStream.foreachBatch(judge).option("checkpointLocation", f"{out}/_checkpoint"), trigger, wait)
    return spark.read.schema(REASON_SCHEMA).parquet(f"{out}/quarantine").select(*REASON_SCHEMA.names)
