"""The three job logs in one shape, the week-partitioned job store, and database reads.

The store holds one row per source row: process, log_id, station (machine or welder),
item (program, part or product), start and end, done and other quantity, and week_no.
Each load run writes its rows below ``process=/week_no=/run=`` and commits a marker that names
the runs holding each week. Readers see these runs only, so a load that stops half way is
invisible and the next run loads the same rows again under a new run id.

A manifest says what each file of the logs holds per week. Jobs that follow the logs compare it
with what they did last, so they read new and changed files and the weeks these concern.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from shopcost.config import BENDING, LASER, WELDING
from shopcost.functions.calendar import week_no
from shopcost.sources import commits
from shopcost.sources.tables import SCHEMAS, conform, read_table

PROCESSES = (LASER, BENDING, WELDING)
LOG_TABLE = {LASER: "laser_jobs", BENDING: "bending_jobs", WELDING: "welding_jobs"}
STATION = {LASER: "machine", BENDING: "machine", WELDING: "worker_id"}
ITEM = {LASER: "program_id", BENDING: "part_no", WELDING: "parent_no"}
OTHER_QTY = {LASER: "bad_qty", BENDING: "bad_qty", WELDING: "expected_qty"}

STORE_SCHEMA = StructType([
    StructField("process", StringType()), StructField("log_id", LongType()),
    StructField("station", StringType()), StructField("item", StringType()),
    StructField("start_ts", TimestampNTZType()), StructField("end_ts", TimestampNTZType()),
    StructField("done_qty", LongType()), StructField("other_qty", LongType()),
    StructField("week_no", IntegerType())])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]


def store_rows(log: DataFrame, process: str) -> DataFrame:
    """One log in the store's shape; values are copied unchanged."""
    return log.select(
        F.lit(process).alias("process"), "log_id", F.col(STATION[process]).alias("station"),
        F.col(ITEM[process]).alias("item"), "start_ts", "end_ts", "done_qty",
        F.col(OTHER_QTY[process]).alias("other_qty"), week_no("start_ts").alias("week_no"))


def read_logs(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three logs of a folder of Parquet tables, with their declared schemas."""
    return {p: read_table(spark, folder, LOG_TABLE[p]) for p in PROCESSES}


def read_log_jdbc(spark: SparkSession, url: str, table: str, process: str,
                  lower: int, upper: int, partitions: int,
                  properties: dict[str, str] | None = None) -> DataFrame:
    """Read one job log from the plant database in ``partitions`` parallel slices.

    The slices split the ``log_id`` range, so each executor reads its own share and
    filters on ``log_id`` and the timestamps are pushed into the database query.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", "log_id").option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return conform(reader.load(), LOG_TABLE[process])


# ----------------------------------------------------------------------------- store

def _data(store: str) -> str:
    return f"{store.rstrip('/')}/data"


def _commits(store: str) -> str:
    return f"{store.rstrip('/')}/_commits"


Digests = dict[str, dict[str, int]]


def _digest(columns: list[str]) -> Column:
    """A hash of all values of a row; hashes skip nulls, so each value goes with the number of its column."""
    return F.xxhash64(*[F.struct(F.lit(k), c) for k, c in enumerate(columns)]).cast("decimal(38,0)")


def _read_files(spark: SparkSession, process: str, paths: list[str]) -> DataFrame:
    """Rows of some files of a log, with the file they are from."""
    table = LOG_TABLE[process]
    if not paths:
        return spark.createDataFrame([], SCHEMAS[table]).withColumn("path", F.lit(""))
    # The path comes with spaces and the like as %20, but with + as it is
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return spark.read.schema(SCHEMAS[table]).parquet(*paths).select(*SCHEMAS[table].names, path.alias("path"))


def file_summaries(spark: SparkSession, folder: str, cache: str, schema: str,
                   summed_up: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """What each file of the logs of ``folder`` holds, read once per file.

    ``summed_up`` gets rows of a log with their ``path``, and the process, and returns columns path
    and those of ``schema``. The summaries are kept below ``cache``; a file is read again only if its
    size or time of change differs. Returns process, path, stamp and the columns of ``schema``,
    which are null for a file without rows.
    """
    columns = ["process", "path", "stamp"]
    listed = reduce(DataFrame.union, [
        spark.read.format("binaryFile").option("recursiveFileLookup", "true")
        .load(f"{folder.rstrip('/')}/{LOG_TABLE[p]}.parquet").select(
            F.lit(p).alias("process"), "path",
            F.concat_ws("-", "length", F.unix_micros("modificationTime")).alias("stamp")) for p in PROCESSES])
    kept = f"process string, path string, stamp string, {schema}"
    last = commits.last_marker(spark, f"{cache}/_commits")
    known = spark.read.schema(kept).parquet(last["path"]) if last else spark.createDataFrame([], kept)
    files = listed.join(known.groupBy(columns).agg(F.lit(True).alias("known")), columns, "left").collect()
    fresh = [f for f in files if not f["known"]]
    if last and not fresh and len(files) == last["files"]:
        return known
    found = [known.join(listed, columns, "left_semi")]
    for process in PROCESSES:
        new = [f[:3] for f in fresh if f["process"] == process]
        sums = summed_up(_read_files(spark, process, [path for _, path, _ in new]), process)
        stamps = spark.createDataFrame(new, "process string, path string, stamp string")
        found.append(stamps.join(sums, "path", "left").select(known.columns))
    run = commits.new_run_id()
    reduce(DataFrame.union, found).write.parquet(f"{cache}/files-{run}")
    commits.write_marker(spark, f"{cache}/_commits", f"{run}.json", {"path": f"{cache}/files-{run}", "files": len(files)})
    return spark.read.schema(kept).parquet(f"{cache}/files-{run}")


def file_manifest(spark: SparkSession, folder: str, cache: str) -> DataFrame:
    """A digest of each log file's rows for each week.

    Digests are sums of row hashes, so repeated rows count too, and those of several files add up.
    """
    def digests(rows: DataFrame, process: str) -> DataFrame:
        return rows.groupBy("path", week_no("start_ts").alias("week")).agg(
            F.sum(_digest(SCHEMAS[LOG_TABLE[process]].names)).alias("digest"))

    return file_summaries(spark, folder, cache, "week int, digest decimal(38,0)", digests)


def week_digests(manifest: DataFrame) -> Digests:
    """The digest of all rows of each log for each week."""
    out: Digests = {p: {} for p in PROCESSES}
    for r in manifest.where("digest is not null").groupBy("process", "week").agg(F.sum("digest").alias("d")).collect():
        out[r["process"]][str(r["week"])] = int(r["d"])
    return out


def changed_weeks(now: Digests, then: Digests) -> dict[str, set[str]]:
    """Per process, the weeks whose rows were added, changed or removed."""
    return {p: {w for w in now[p].keys() | then.get(p, {}).keys() if now[p].get(w) != then.get(p, {}).get(w)}
            for p in PROCESSES}


def rows_of_weeks(spark: SparkSession, manifest: DataFrame, process: str, weeks: set[str]) -> DataFrame:
    """A log's rows of some weeks, from the files that hold such rows."""
    week = F.coalesce(F.col("week").cast("string"), F.lit("None"))
    paths = manifest.where((F.col("process") == process) & week.isin(sorted(weeks)) & F.col("digest").isNotNull())
    rows = _read_files(spark, process, [r["path"] for r in paths.select("path").distinct().collect()]).drop("path")
    own = F.coalesce(week_no("start_ts").cast("string"), F.lit("None"))
    return conform(rows.where(own.isin(sorted(weeks))), LOG_TABLE[process])


def committed(spark: SparkSession, store: str) -> dict:
    """What the last committed run says: the runs that hold each week, and the highest log_ids."""
    return commits.last_marker(spark, _commits(store)) or {"held": {}, "max_log_id": {}}


def watermarks(spark: SparkSession, store: str) -> dict[str, int]:
    """Highest committed log_id per process (absent before the first load)."""
    return {p: top for p, top in committed(spark, store)["max_log_id"].items() if top is not None}


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The committed rows of the store; runs that never committed or were replaced are pruned away."""
    held = committed(spark, store)["held"]
    if not held:
        return spark.createDataFrame([], STORE_SCHEMA)
    schema = StructType(STORE_SCHEMA.fields + [StructField("run", StringType())])
    weeks = defaultdict(list)
    for process, by_week in held.items():
        for week, runs in by_week.items():
            weeks[process, tuple(runs)].append(week)
    week = F.coalesce(F.col("week_no").cast("string"), F.lit("None"))
    current = reduce(lambda a, b: a | b, [(F.col("process") == process) & F.col("run").isin(*runs) & week.isin(*of)
                                          for (process, runs), of in weeks.items()], F.lit(False))
    return spark.read.schema(schema).parquet(_data(store)).filter(current).select(*STORE_COLUMNS)


def _commit(spark: SparkSession, store: str, rows: DataFrame, replaced: dict[str, set[str]],
            notes: dict | None = None) -> dict:
    """Write ``rows`` as one run, which alone holds the ``replaced`` weeks from now on, and commit it."""
    last, run = committed(spark, store), commits.new_run_id()
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("process", "week_no", "run").parquet(_data(store))
    schema = StructType(STORE_SCHEMA.fields + [StructField("run", StringType())])
    written = spark.read.schema(schema).parquet(_data(store)).filter(F.col("run") == run).groupBy(
        "process", "week_no").agg(F.max("log_id").alias("top")).collect()
    held = {p: {w: runs for w, runs in last["held"].get(p, {}).items() if w not in replaced.get(p, ())} for p in PROCESSES}
    tops = dict(last["max_log_id"])
    for r in written:
        held[r["process"]].setdefault(str(r["week_no"]), []).append(run)
        tops[r["process"]] = max(r["top"], tops.get(r["process"], r["top"]))
    payload = {"run": run, "held": held, "max_log_id": tops} | (notes or {})
    commits.write_marker(spark, _commits(store), f"{run}.json", payload)
    return payload


def load_increment(spark: SparkSession, logs: dict[str, DataFrame], store: str) -> dict:
    """Append the rows above each log's watermark as one run, then commit the run.

    The filter ``log_id > watermark`` reaches the Parquet reader or the database query,
    so a run reads only the new rows. Returns the commit payload.
    """
    marks = watermarks(spark, store)
    return _commit(spark, store, reduce(DataFrame.unionByName, [
        store_rows(log.filter(F.col("log_id") > marks[p]) if p in marks else log, p) for p, log in logs.items()]), {})


#: A week held by more runs than this is written anew, so that its files don't get many and small.
MOST_RUNS = 20


def load_logs(spark: SparkSession, folder: str, store: str) -> None:
    """Bring the store up to date with the logs of ``folder``.

    Loads the rows above each log's watermark. Weeks whose earlier rows changed are replaced as a
    whole. Only files that hold rows of changed weeks are read, and none if nothing changed.
    """
    manifest = file_manifest(spark, folder, f"{store.rstrip('/')}/manifest")
    last, now = committed(spark, store), week_digests(manifest)
    loaded = last.get("loaded", {})
    changed, replaced, frames = changed_weeks(now, loaded), {}, []
    for process, weeks in changed.items():
        if not weeks:
            continue
        rows, top = rows_of_weeks(spark, manifest, process, weeks), last["max_log_id"].get(process, -1)
        week = F.coalesce(week_no("start_ts").cast("string"), F.lit("None"))
        before = {r["week"]: int(r["digest"]) for r in rows.where(F.col("log_id") <= top).groupBy(
            week.alias("week")).agg(F.sum(_digest(rows.columns)).alias("digest")).collect()}
        held = last["held"].get(process, {})
        replaced[process] = {w for w in weeks if before.get(w) != loaded.get(process, {}).get(w)
                             or len(held.get(w, [])) >= MOST_RUNS}
        frames.append(store_rows(rows.where((F.col("log_id") > top) | week.isin(sorted(replaced[process]))), process))
    if frames:
        _commit(spark, store, reduce(DataFrame.unionByName, frames), replaced, {"loaded": now})
