"""Loads, histories and publishes survive reruns and stops without losing or repeating rows."""

from __future__ import annotations

import shutil
from pathlib import Path

import pandas as pd
import pytest
from compare import diff
from pyspark.sql import functions as F

from shopcost.plans import costing, pipelines
from shopcost.sources import joblogs
from shopcost.streaming import jobs as streaming_jobs


def copy_tables(data_root: Path, scratch: str, scale: str = "sf0.001") -> str:
    """A copy of the tables that tests may change, whatever rights the originals have."""
    folder = Path(scratch) / "plänt 1+2 %20"
    folder.mkdir()
    for table in (data_root / scale).glob("*.parquet"):
        shutil.copyfile(table, folder / table.name)
    return str(folder)


def test_ingest_is_incremental_and_idempotent(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    store = f"{scratch}/store"
    first = pipelines.ingest_job_logs(spark, folder, store).toPandas()
    second = pipelines.ingest_job_logs(spark, folder, store).toPandas()
    assert len(first) == len(second)
    assert not second.duplicated(["process", "log_id"]).any()
    sizes = sum(len(pd.read_parquet(f"{folder}/{t}.parquet")) for t in joblogs.LOG_TABLE.values())
    assert len(second) == sizes


def test_ingest_ignores_a_run_that_never_committed(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    store = f"{scratch}/store"
    logs = joblogs.read_logs(spark, folder)
    # A run stopped after writing its files but before its marker.
    (joblogs.store_rows(logs["laser"], "laser").withColumn("run", F.lit("stopped-run"))
     .write.partitionBy("process", "week_no", "run").parquet(f"{store}/data"))
    assert joblogs.read_store(spark, store).count() == 0
    rows = pipelines.ingest_job_logs(spark, folder, store).toPandas()
    assert not rows.duplicated(["process", "log_id"]).any()


def test_ingest_loads_only_new_log_ids(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    store = f"{scratch}/store"
    logs = joblogs.read_logs(spark, folder)
    cut = logs["laser"].agg(F.percentile_approx("log_id", 0.5)).first()[0]
    early = dict(logs, laser=logs["laser"].filter(F.col("log_id") <= cut))
    joblogs.load_increment(spark, early, store)
    payload = joblogs.load_increment(spark, logs, store)
    stored = joblogs.read_store(spark, store)
    assert stored.filter(F.col("process") == "laser").count() == logs["laser"].count()
    assert stored.groupBy("process", "log_id").count().filter(F.col("count") > 1).count() == 0
    assert payload["max_log_id"]["laser"] == logs["laser"].agg(F.max("log_id")).first()[0]


def test_weekly_run_resumes_and_replaces_weeks(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    history = f"{scratch}/history"
    first = pipelines.weekly_cost_run(spark, folder, history).toPandas()
    again = pipelines.weekly_cost_run(spark, folder, history).toPandas()
    redo = pipelines.weekly_cost_run(spark, folder, history, weeks=[10, 11]).toPandas()
    key = ["week_no", "process", "part_no", "parent_no"]
    for df in (again, redo):
        assert len(df) == len(first)
        assert not df.duplicated(key).any()


def shifted(folder: str, table: str, change) -> None:
    """Rewrite one table of a copied plant."""
    path = Path(folder) / f"{table}.parquet"
    frame = pd.read_parquet(path, dtype_backend="pyarrow")
    change(frame).to_parquet(path, index=False)


def test_weekly_history_follows_late_rows_and_replaced_logs(spark, data_root, scratch):
    folder, history = copy_tables(data_root, scratch), f"{scratch}/history"
    key = ["week_no", "process", "part_no", "parent_no"]

    def current(name):
        frame = pipelines.weekly_cost_run(spark, folder, name).toPandas()
        return frame.sort_values(key, ignore_index=True)

    before = current(history)

    def late(frame):
        done = frame[(frame["done_qty"] > 0) & (frame["start_ts"] > pd.Timestamp("2025-05-01"))]
        row = done[done["part_no"].notna() & done["end_ts"].notna()].iloc[[0]]
        return pd.concat([frame, row.assign(log_id=frame["log_id"].max() + 1, done_qty=977)])

    shifted(folder, "bending_jobs", late)
    after = current(history)
    pd.testing.assert_frame_equal(after, current(f"{scratch}/afresh"))
    assert not after.equals(before)

    # The log of another period: its weeks replace the earlier ones
    shifted(folder, "bending_jobs", lambda f: f[f["start_ts"] < pd.Timestamp("2025-03-01")])
    pd.testing.assert_frame_equal(current(history), current(f"{scratch}/afresh2"))


def test_completed_and_corrected_jobs_replace_their_earlier_values(spark, data_root, scratch):
    folder = copy_tables(data_root, scratch)
    full = pd.read_parquet(f"{folder}/bending_jobs.parquet", dtype_backend="pyarrow")
    fit = full[(full["done_qty"] > 0) & full["part_no"].notna() & full["end_ts"].notna()
               & (full["start_ts"] > pd.Timestamp("2025-05-01"))]
    running = full["log_id"].isin(fit["log_id"].iloc[:20])
    shifted(folder, "bending_jobs", lambda f: f.assign(end_ts=f["end_ts"].mask(running)))

    def results(name):
        costs = pipelines.weekly_cost_run(spark, folder, f"{scratch}/{name}-history").toPandas()
        jobs = pipelines.ingest_job_logs(spark, folder, f"{scratch}/{name}-store").toPandas()
        return [costs.sort_values(["week_no", "process", "part_no", "parent_no"], ignore_index=True),
                jobs.sort_values(["process", "log_id"], ignore_index=True)]

    before = results("kept")
    shifted(folder, "bending_jobs", lambda f: full)
    for old, new, afresh in zip(before, results("kept"), results("afresh"), strict=True):
        pd.testing.assert_frame_equal(new, afresh)
        assert not new.equals(old)


def test_a_run_without_changes_reads_no_job_rows(spark, data_root, scratch, monkeypatch):
    folder = copy_tables(data_root, scratch)
    costs = pipelines.weekly_cost_run(spark, folder, f"{scratch}/history").count()
    jobs = pipelines.ingest_job_logs(spark, folder, f"{scratch}/store").count()
    read = []
    monkeypatch.setattr(joblogs, "_read_files", lambda *a: read.append(a))
    assert pipelines.weekly_cost_run(spark, folder, f"{scratch}/history").count() == costs
    assert pipelines.ingest_job_logs(spark, folder, f"{scratch}/store").count() == jobs
    assert not read


def test_a_correction_replaces_only_its_week(spark, data_root, scratch):
    folder, store, history = copy_tables(data_root, scratch), f"{scratch}/store", f"{scratch}/history"

    def results():
        costs = pipelines.weekly_cost_run(spark, folder, history)
        jobs = pipelines.ingest_job_logs(spark, folder, store)
        return costs.toPandas(), jobs.toPandas(), joblogs.committed(spark, store)["held"]["bending"]

    _, _, held = results()

    def corrected(frame):
        week = (frame["start_ts"] >= pd.Timestamp("2025-05-04")) & (frame["start_ts"] < pd.Timestamp("2025-05-11"))
        return frame.assign(done_qty=frame["done_qty"].mask(week, 5))

    shifted(folder, "bending_jobs", corrected)
    costs, jobs, held_after = results()
    assert {w for w in held if held[w] != held_after[w]} == {"19"}
    afresh = pipelines.ingest_job_logs(spark, folder, f"{scratch}/afresh").toPandas()
    assert diff(jobs, afresh) is None
    assert diff(costs, pipelines.weekly_cost_run(spark, folder, f"{scratch}/afresh2").toPandas()) is None


def test_a_stopped_history_goes_on_at_the_next_week(spark, data_root, scratch, monkeypatch):
    folder, history = str(data_root / "sf0.001"), f"{scratch}/history"
    write, done = pipelines.commits.write_marker, []

    def stop_after_two(spark, where, name, payload):
        if where.endswith("history/_commits"):
            if len(done) == 1:
                raise KeyboardInterrupt
            done.append(payload)
        write(spark, where, name, payload)

    monkeypatch.setattr(pipelines.commits, "write_marker", stop_after_two)
    with pytest.raises(KeyboardInterrupt):
        pipelines.weekly_cost_run(spark, folder, history, weeks_at_once=30)
    monkeypatch.setattr(pipelines.commits, "write_marker", write)
    found = pipelines.weekly_cost_run(spark, folder, history, weeks_at_once=30).toPandas()
    last = pipelines.commits.last_marker(spark, f"{history}/_commits")["weeks"]
    assert {w: last[w] for w in done[0]["weeks"]} == done[0]["weeks"]
    assert diff(found, pipelines.weekly_cost_run(spark, folder, f"{scratch}/afresh").toPandas()) is None


def test_report_text_survives_the_round_trip(spark, scratch):
    from shopcost.sources.sinks import read_report, write_report

    texts = ["", None, 'a "quoted" word', "two\nlines", "x,y", " padded ", "back\\slash"]
    frame = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    write_report(frame, f"{scratch}/report")
    assert {r.k: r.text for r in read_report(spark, f"{scratch}/report", frame.schema).collect()} == dict(enumerate(texts))


def test_clean_logs_have_no_faults(spark, data_root, scratch):
    folder = copy_tables(data_root, scratch)
    for table in joblogs.LOG_TABLE.values():
        shifted(folder, table, lambda f: f.iloc[:0])
    assert pipelines.validate_job_logs(spark, folder, f"{scratch}/checked").columns == ["process", "log_id", "reason"]
    assert pipelines.validate_job_logs(spark, folder, f"{scratch}/again").isEmpty()


def test_merge_replaces_keys_and_keeps_others(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    table = f"{scratch}/standing"
    sheet = costing.cost_sheet_frame(spark, folder)
    old = spark.createDataFrame(
        [("OLD-1", "C9", 1.0, None, None, None, None)], sheet.schema)
    pipelines.merge_by_key(spark, old, table, pipelines.SHEET_KEYS)
    merged = pipelines.cost_sheet_merge(spark, folder, table).toPandas()
    assert len(merged) == sheet.count() + 1
    merged2 = pipelines.cost_sheet_merge(spark, folder, table).toPandas()
    assert len(merged2) == len(merged)
    assert not merged2.duplicated(pipelines.SHEET_KEYS).any()


def test_export_is_ordered_within_each_week(spark, data_root, scratch):
    folder = str(data_root / "sf0.001")
    out = f"{scratch}/export"
    rows = pipelines.job_detail_export(spark, folder, out, files_per_week=3)
    assert rows.count() > 0
    for process in ("laser", "bending", "welding"):
        weeks = [p for p in Path(out, process).iterdir() if p.name.startswith("week_no=")]
        assert weeks
        for week in weeks[:5]:
            parts = sorted(week.glob("part-*.csv"))
            frame = pd.concat([pd.read_csv(p) for p in parts])
            keys = list(zip(pd.to_datetime(frame["start_ts"]), frame["log_id"]))
            assert keys == sorted(keys)


def test_stream_ingest_restarts_without_repeats(spark, data_root, scratch):
    folder = copy_tables(data_root, scratch)
    store = f"{scratch}/stream_store"
    first = streaming_jobs.stream_job_ingest(spark, folder, store).count()
    second = streaming_jobs.stream_job_ingest(spark, folder, store).toPandas()
    assert len(second) == first
    assert not second.duplicated(["process", "log_id"]).any()


def test_stream_weekly_seconds_updates_with_late_files(spark, data_root, scratch):
    folder = Path(scratch) / "landing"
    for t in joblogs.LOG_TABLE.values():
        (folder / f"{t}.parquet").mkdir(parents=True)
    src = data_root / "sf0.001"
    out = f"{scratch}/weekly"
    for t in joblogs.LOG_TABLE.values():
        frame = pd.read_parquet(src / f"{t}.parquet").sort_values("log_id")
        half = len(frame) // 2
        frame.iloc[:half].to_parquet(folder / f"{t}.parquet" / "a.parquet", index=False)
    streaming_jobs.stream_weekly_job_seconds(spark, str(folder), out).count()
    for t in joblogs.LOG_TABLE.values():
        frame = pd.read_parquet(src / f"{t}.parquet").sort_values("log_id")
        half = len(frame) // 2
        frame.iloc[half:].to_parquet(folder / f"{t}.parquet" / "b.parquet", index=False)
    got = streaming_jobs.stream_weekly_job_seconds(spark, str(folder), out).toPandas()
    expected = costing.weekly_job_seconds(spark, str(src)).toPandas()
    merged = got.merge(expected, on=["process", "week_no"], suffixes=("", "_batch"))
    assert len(got) == len(expected) == len(merged)
    assert (merged["jobs"] == merged["jobs_batch"]).all()
    assert ((merged["job_seconds"] - merged["job_seconds_batch"]).abs() < 1e-6).all()


def test_stream_validation_ends_like_the_batch_in_any_order(spark, data_root, scratch):
    """Rows with smaller log_ids arrive last, so the first of several rows alike changes twice."""
    folder, out = Path(copy_tables(data_root, scratch, "odd")), f"{scratch}/checked"
    expected = pipelines.validate_job_logs(spark, str(data_root / "odd"), f"{scratch}/batch").toPandas()
    logs = {t: pd.read_parquet(data_root / "odd" / f"{t}.parquet", dtype_backend="pyarrow")
            for t in joblogs.LOG_TABLE.values()}
    landing = Path(scratch) / "landing"
    for table in folder.glob("*.parquet"):
        if table.stem in logs:
            (landing / table.name).mkdir(parents=True)
        else:
            landing.mkdir(exist_ok=True)
            shutil.copyfile(table, landing / table.name)
    for part in (2, 1, 0):
        for table, frame in logs.items():
            third = frame["log_id"].rank(method="dense", pct=True).mul(2.999).astype(int)
            frame[third == part].to_parquet(landing / f"{table}.parquet" / f"{part}.parquet", index=False)
        found = streaming_jobs.stream_job_validation(spark, str(landing), out).toPandas()
    assert (expected["reason"] == "repeat").sum() > 10
    assert diff(found, expected) is None
