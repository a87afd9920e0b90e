"""BOM walks against a brute-force walk, sketches against exact values, learned times
against held-out standard times."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopcost.operators import bom, estimates
from shopcost.plans import analysis
from shopcost.plans.run import CostingRun
from shopcost.sources.tables import SCHEMAS


def brute_force(edges: dict[tuple[str, str], int]):
    """Enumerate simple paths in plain Python: (top, item) -> (depth, total)."""
    children: dict[str, list[tuple[str, int]]] = {}
    for (src, dst), q in edges.items():
        children.setdefault(src, []).append((dst, q))
    parts = {d for _, d in edges}
    tops = {s for s, _ in edges} - parts
    out: dict[tuple[str, str], list] = {}

    def walk(top, node, path, qty):
        for child, q in children.get(node, []):
            if child in path:
                continue
            key = (top, child)
            depth = len(path)
            cur = out.setdefault(key, [depth, 0])
            cur[0] = min(cur[0], depth)
            cur[1] += qty * q
            walk(top, child, path + [child], qty * q)

    for t in tops:
        walk(t, t, [t], 1)
    return {k: tuple(v) for k, v in out.items()}


def brute_cycles(edges):
    children: dict[str, set[str]] = {}
    for s, d in edges:
        children.setdefault(s, set()).add(d)
    result = {}
    for start in children:
        frontier, seen, dist = {start}, set(), 0
        while frontier:
            dist += 1
            nxt = set()
            for n in frontier:
                nxt |= children.get(n, set())
            if start in nxt:
                result[start] = dist
                break
            frontier = nxt - seen
            seen |= nxt
    return result


# Made-up routing rows: two levels, a shared sub-assembly, a diamond, repeated and
# self edges, a null parent, null and zero quantities, and a loop X -> Y -> Z -> X
# hanging under top T2.
ROUTING = [("P1", "T1", 2, "MZ"), ("P1", "T1", 3, "MZ"), ("Q1", "P1", 4, "MB"),
           ("Q2", "P1", None, "MB"), ("P2", "T1", 0, "MZ"), ("Q1", "P2", 5, "MC"),
           ("R1", "Q1", 2, "MB"), ("T1", "T1", 9, "MB"), ("S1", None, 2, "MB"),
           ("X", "T2", 1, "MZ"), ("Y", "X", 2, "MB"), ("Z", "Y", 3, "MB"), ("X", "Z", 4, "MB"),
           ("W", "Z", 1, "MB"), ("P1", "T2", 1, "MZ")]


def routing_df(spark):
    return spark.createDataFrame(ROUTING, SCHEMAS["routing_bom"])


def expected_edges():
    best: dict[tuple[str, str], int | None] = {}
    for part, parent, q, _ in ROUTING:
        if parent is None or parent == part:
            continue
        key = (parent, part)
        prev = best.get(key)
        best[key] = q if prev is None else (max(prev, q) if q is not None else prev)
    return {k: (v if v is not None and v >= 1 else 1) for k, v in best.items()}


def test_explosion_matches_brute_force(spark):
    got = {(r["top_no"], r["item_no"]): (r["depth"], r["total_qty"])
           for r in bom.explode_bom(bom.bom_edges(routing_df(spark))).collect()}
    assert got == brute_force(expected_edges())


def test_cycles_match_brute_force(spark):
    got = {r["item_no"]: r["cycle_len"]
           for r in bom.find_cycles(bom.bom_edges(routing_df(spark))).collect()}
    assert got == brute_cycles(expected_edges()) == {"X": 3, "Y": 3, "Z": 3}


def test_stacked_diamonds_and_tangled_loops(spark):
    rng = random.Random(2)
    edges = {}
    for graph in range(12):  # small graphs with loops inside and between loops
        for _ in range(rng.randrange(6, 16)):
            a, b = rng.sample(range(8), 2)
            edges[f"{graph}-{a}", f"{graph}-{b}"] = rng.randrange(1, 4)
        edges[f"{graph}-top", f"{graph}-0"] = 2
    frame = spark.createDataFrame([(a, b, q) for (a, b), q in edges.items()], "src string, dst string, qty long")
    assert {(r["top_no"], r["item_no"]): (r["depth"], r["total_qty"])
            for r in bom.explode_bom(frame).collect()} == brute_force(edges)
    assert {r["item_no"]: r["cycle_len"] for r in bom.find_cycles(frame).collect()} == brute_cycles(edges)

    stacked = [(f"{k:02}", f"{k:02}{side}", 1) for k in range(25) for side in "ab"] + [
        (f"{k:02}{side}", f"{k + 1:02}", 1) for k in range(25) for side in "ab"]
    found = {r["item_no"]: r for r in bom.explode_bom(spark.createDataFrame(stacked, frame.schema)).collect()}
    assert (found["25"]["total_qty"], found["25"]["depth"], len(found)) == (2 ** 25, 50, 75)


def test_explosion_on_tables_matches_brute_force(spark, data_root):
    folder = str(data_root / "odd")
    routing = pd.read_parquet(f"{folder}/routing_bom.parquet")
    edges = {}
    for part, parent, q in routing[["part_no", "parent_no", "required_qty"]].itertuples(
            index=False):
        if parent is None or part is None or parent == part:
            continue
        q = None if pd.isna(q) else int(q)
        prev = edges.get((parent, part), "absent")
        if prev == "absent":
            edges[(parent, part)] = q
        elif q is not None:
            edges[(parent, part)] = q if prev is None else max(prev, q)
    edges = {k: (v if v is not None and v >= 1 else 1) for k, v in edges.items()}
    got = {(r["top_no"], r["item_no"]): (r["depth"], r["total_qty"])
           for r in analysis.bom_explosion(spark, folder).collect()}
    assert got == brute_force(edges)


def exact_rank_bounds(values: np.ndarray, q: float):
    v = np.sort(values)
    n = len(v)
    lo = int(np.clip(np.floor((q - 0.01) * n), 0, n - 1))
    hi = int(np.clip(np.ceil((q + 0.01) * n), 0, n - 1))
    return v[lo], v[hi]


def test_duration_quantiles_within_rank_error(spark, data_root):
    folder = str(data_root / "sf0.01")
    run = CostingRun.load(spark, folder)
    approx = {(r["process"], r["week_no"]): r for r in
              analysis.approx_job_duration_quantiles(spark, folder).collect()}
    for process in ("laser", "bending", "welding"):
        exact = run.kept(process).select("week_no", "duration_s").toPandas()
        for week, grp in exact.groupby("week_no"):
            row = approx[(process, week)]
            assert row["jobs"] == len(grp)
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                lo, hi = exact_rank_bounds(grp["duration_s"].to_numpy(), q)
                assert lo <= row[col] <= hi


def test_distinct_items_within_five_percent(spark, data_root):
    folder = str(data_root / "sf0.01")
    run = CostingRun.load(spark, folder)
    approx = {(r["process"], r["week_no"]): r["items"] for r in
              analysis.approx_distinct_items_per_week(spark, folder).collect()}
    items = {"laser": "program_id", "bending": "part_no", "welding": "parent_no"}
    for process, col in items.items():
        exact = (run.kept(process).groupBy("week_no")
                 .agg(F.countDistinct(col).alias("n")).collect())
        for r in exact:
            assert abs(approx[(process, r["week_no"])] - r["n"]) <= 0.05 * r["n"]


def test_learned_minutes_on_held_out_products(spark, data_root):
    folder = str(data_root / "sf0.1")
    run = CostingRun.load(spark, folder)
    labels = estimates.std_labels(run.parsed_std_times)
    parents = sorted(r[0] for r in labels.select("parent_no").collect())
    train = spark.createDataFrame([(p,) for p in parents[::2]], "parent_no string")
    held_out = set(parents[1::2])
    est = estimates.estimate_std_minutes(run.welding_productive, run.parsed_std_times, train)
    rows = est.join(labels, "parent_no").filter(F.col("jobs") >= 5).collect()
    errors = [abs(r["est_minutes"] - r["label"]) / r["label"] for r in rows
              if r["parent_no"] in held_out]
    assert len(errors) >= 10
    assert float(np.median(errors)) <= 0.25
    assert all(r["est_minutes"] > 0 for r in est.collect())
