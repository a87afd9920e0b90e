"""Plans of jobs over large logs: what reaches one task must not grow with the logs."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopcost.operators import labour as lb
from shopcost.operators import reports as rp
from shopcost.plans import pipelines, reviews
from shopcost.sources.tables import SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_runs_of_a_busy_program_are_joined_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(lb, "RUNS_AT_ONCE", 10)
    jobs = spark.range(103).select(
        F.col("id").alias("log_id"), F.when(F.col("id") < 100, "busy").alias("program_id"),
        F.lit(1).alias("week_no"), F.lit(6.0).alias("duration_s"), F.current_timestamp().alias("start_ts"))
    nest = spark.createDataFrame([("busy", "A-1", 1), ("busy", "B-1", 2)], "program_id string, part_no string, nest_qty long")
    routing = spark.createDataFrame([], "part_no string, parent_no string, required_qty long, process_code string")
    wages = spark.createDataFrame([(1, 0.0, 618.0, 0.0, 0.0)], "week_no int, nesting_wage double, laser_wage double, bending_wage double, welding_wage double")
    pieces, parts = lb._in_pieces(jobs, lb.program_parts(nest, routing))
    assert pieces.where("program_id = 'busy'").select("piece").distinct().count() == 10 and parts.count() == 20
    rows = lb.laser_allocated_rows(jobs, nest, routing, wages).collect()
    assert sorted((r.log_id, r.part_no, r.qty, r.allocated_s, r.allocated_cost) for r in rows) == sorted(
        [(k, part, q, 2.0 * q, 2.0 * q) for k in range(100) for part, q in (("A-1", 1), ("B-1", 2))]
        + [(k, "None", 1, 6.0, 6.0) for k in range(100, 103)])


def test_weekly_product_cost_adds_up_edges_in_one_join(spark):
    weekly = spark.createDataFrame(
        [(1, "laser", "A-1", "A", 2.0), (1, "bending", "A-1", "A", 3.0), (1, "welding", "A", "A", 5.0), (2, "laser", "B-1", "B", None)],
        "week_no int, process string, part_no string, parent_no string, unit_cost double")
    routing = spark.createDataFrame(
        [("A-1", "A", 4, "MB"), ("A-1", "A", 0, "MB"), ("A-1", "A", None, "MC")],
        "part_no string, parent_no string, required_qty long, process_code string")
    costs = rp.product_cost_by_week(weekly, routing, {"laser": "MB", "bending": "MC"})
    assert sorted(map(tuple, costs.collect())) == [(1, "A", 3, 18.0), (2, "B", 1, 0.0)]
    assert plan(costs).count("Join ") == 1


def test_misspelt_keys_count_log_rows_before_any_join(spark, scratch):
    tables = {"laser_jobs": "program_id", "bending_jobs": "part_no", "welding_jobs": "parent_no",
              "nest_lines": "program_id", "material_bom": "parent_no"}
    for table, column in tables.items():
        misspelt = table.endswith("jobs")
        empty = spark.createDataFrame([], SCHEMAS[table])
        row = spark.createDataFrame([("a 1" if misspelt else "A-1",)] * 2 + [("A-1",)], f"{column} string")
        empty.unionByName(row, allowMissingColumns=True).write.parquet(f"{scratch}/{table}.parquet")
    spark.createDataFrame([("A-1", "A-1", 1, "MB")], SCHEMAS["routing_bom"]).write.parquet(f"{scratch}/routing_bom.parquet")
    found = reviews.key_matches(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [(p, "a 1", "A-1", 2) for p in ("bending", "laser", "welding")]
    assert "LeftAnti" not in plan(found)


def test_repeats_are_found_without_doubling_the_rows(spark):
    rows = spark.createDataFrame(
        [("laser", k, "m", None if k < 3 else "p", None, None, k // 5, None) for k in range(6)],
        "process string, log_id long, station string, item string, start_ts timestamp_ntz, end_ts timestamp_ntz, done_qty long, other_qty long")
    judged = pipelines.with_repeats(rows)
    assert {r.log_id for r in judged.where("repeat").collect()} == {1, 2, 4} and judged.columns == [*rows.columns, "repeat"]
    assert plan(judged).count("AS alike") == 1


def test_repeats_are_counted_by_hashes_instead_of_whole_rows(spark):
    """Missing values count as equal to each other, but not to empty text or to those of another column."""
    values = [("m", None), (None, "m"), ("", None), (None, None), ("m", None), (None, "")]
    rows = spark.createDataFrame(
        [("laser", k, station, item, None, None, None, k // 6) for k, (station, item) in enumerate(values)],
        "process string, log_id long, station string, item string, start_ts timestamp_ntz, end_ts timestamp_ntz, done_qty long, other_qty long")
    judged = pipelines.with_repeats(rows)
    assert [r.log_id for r in judged.where("repeat").collect()] == [4]
    grouped = judged.select("repeat")._jdf.queryExecution().analyzed().toString().split("Aggregate [")[1].split("]")[0]
    assert "xxhash64" in grouped
