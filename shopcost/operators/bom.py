"""Multi-level routing BOM: explosion from top products, loops, and costs through all levels.

Steps follow edges from product to part with a join against the edge table, so the work is spread
by item over the cluster. Each step adds up what reaches an item before it goes on, so the number
of paths does not matter. Only items on a loop need their paths one by one; they are found first,
as strongly connected components. Lineage is cut with a checkpoint every step (the shared
checkpoint folder of the cluster).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.session import shared_dir


def bom_edges(routing: DataFrame) -> DataFrame:
    """(src product, dst part, qty): distinct pairs of any process, self edges dropped.

    qty is the largest required quantity of the pair's rows, 1 when that is null or below 1.
    """
    edges = (routing.filter(F.col("parent_no").isNotNull() & F.col("part_no").isNotNull()
                            & (F.col("parent_no") != F.col("part_no")))
             .groupBy("parent_no", "part_no").agg(F.max("required_qty").alias("mq")))
    return edges.select(F.col("parent_no").alias("src"), F.col("part_no").alias("dst"),
                        F.when(F.col("mq") >= 1, F.col("mq")).otherwise(F.lit(1))
                        .cast("bigint").alias("qty"))


def _cut(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def explode_bom(edges: DataFrame) -> DataFrame:
    """(top_no, item_no, depth, total_qty) over all paths that visit no item twice.

    A top product is a source of some edge that is no edge's part. total_qty sums the
    product of edge quantities over the paths; depth is the fewest edges. A path enters and
    leaves each loop at most once, so the ways through loops are worked out once and then
    taken like edges.
    """
    edges = _cut(edges)
    tops = edges.select("src").join(edges.select(F.col("dst").alias("src")), "src", "left_anti").distinct()
    loops = strong_components(edges)
    steps, through = edges.withColumn("depth", F.lit(1)), None
    if not loops.isEmpty():
        marked = edges.join(loops.toDF("src", "loop"), "src", "left").join(loops.toDF("dst", "other"), "dst", "left")
        inside = F.coalesce(F.col("loop") == F.col("other"), F.lit(False))
        outer = marked.where(~inside).select("src", "dst", "qty")
        through = _paths_inside(marked.where(inside).select("src", "dst", "qty"), outer.select("dst"))
        leaving = through.join(outer.toDF("item", "out", "more"), "item").select(
            "src", F.col("out").alias("dst"), (F.col("qty") * F.col("more")).alias("qty"), F.col("depth") + 1)
        steps = _cut(outer.withColumn("depth", F.lit(1)).union(leaving).groupBy("src", "dst").agg(
            F.sum("qty").alias("qty"), F.min("depth").alias("depth")))

    def summed(rows: DataFrame) -> DataFrame:
        return rows.groupBy("top_no", "item_no").agg(F.min("depth").cast("int").alias("depth"),
                                                     F.sum("total_qty").cast("bigint").alias("total_qty"))

    reached = _cut(steps.join(tops, "src", "left_semi").select(
        F.col("src").alias("top_no"), F.col("dst").alias("item_no"), "depth", F.col("qty").alias("total_qty")))
    levels = []
    while not reached.isEmpty():
        levels.append(reached)
        reached = _cut(summed(reached.join(steps.toDF("item_no", "next", "qty", "more"), "item_no").select(
            "top_no", F.col("next").alias("item_no"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total_qty") * F.col("qty")).alias("total_qty"))))
    if not levels:
        return summed(reached)
    found = reduce(DataFrame.union, levels)
    if through is not None:
        found = found.union(found.join(through.toDF("item_no", "next", "qty", "more"), "item_no").select(
            "top_no", "next", F.col("depth") + F.col("more"), F.col("total_qty") * F.col("qty")))
    return summed(found)


def _paths_inside(edges: DataFrame, entries: DataFrame) -> DataFrame:
    """(src, item, qty, depth) of all paths within loops from the items where paths enter them.

    ``qty`` is summed over the paths that visit no item twice. Loops are mistakes in the data and
    short, so these paths are walked one by one.
    """
    edges = _cut(edges)
    open_ = _cut(edges.join(entries.distinct().toDF("src"), "src", "left_semi").select(
        "src", F.col("dst").alias("item"), "qty", F.array("src", "dst").alias("path")))
    levels = [open_]
    while not open_.isEmpty():
        open_ = _cut(open_.join(edges.toDF("item", "next", "more"), "item")
                     .where(~F.array_contains("path", F.col("next"))).select(
            "src", F.col("next").alias("item"), (F.col("qty") * F.col("more")).alias("qty"),
            F.array_append("path", F.col("next")).alias("path")))
        levels.append(open_)
    return _cut(reduce(DataFrame.union, levels).groupBy("src", "item").agg(
        F.sum("qty").alias("qty"), F.min(F.size("path") - 1).alias("depth")))


def _core(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing items with no incoming or no outgoing edge.

    Only items on a loop, or between loops, survive; in a real BOM that is a tiny set, so
    the reachability walk below runs on the core only.
    """
    core = _cut(edges.select("src", "dst"))
    n = core.count()
    while n:
        has_in = core.select(F.col("dst").alias("node")).distinct()
        has_out = core.select(F.col("src").alias("node")).distinct()
        trimmed = (core.join(has_in, core["src"] == has_in["node"], "left_semi")
                   .join(has_out, core["dst"] == has_out["node"], "left_semi"))
        trimmed = _cut(trimmed)
        m = trimmed.count()
        if m == n:
            return trimmed
        core, n = trimmed, m
    return core


def strong_components(edges: DataFrame) -> DataFrame:
    """(item, loop): the items that can reach themselves; those that reach each other share ``loop``.

    Each round gives every item the first item, by name, that leads to it. Items of one component
    get the same one, and those that lead back to it are its component. The rest goes on.
    """
    core, found = _core(edges), []
    while not core.isEmpty():
        lead = _cut(core.select(F.col("src").alias("item")).union(core.select("dst")).distinct().withColumn("lead", F.col("item")))
        while True:
            passed = core.join(lead.toDF("src", "lead"), "src").select(F.col("dst").alias("item"), "lead")
            better = _cut(lead.withColumn("old", F.col("lead")).union(passed.withColumn("old", F.lit(None))).groupBy(
                "item").agg(F.min("lead").alias("lead"), F.max("old").alias("old")))
            lead = better.select("item", "lead")
            if better.where("lead != old").isEmpty():
                break
        own = _cut(core.join(lead.toDF("src", "loop"), "src").join(lead.toDF("dst", "other"), "dst")
                   .where("loop = other").select("src", "dst", "loop"))
        members = new = _cut(lead.where("item = lead"))
        while not new.isEmpty():
            back = own.join(new.select(F.col("item").alias("dst")), "dst", "left_semi").select(
                F.col("src").alias("item"), "loop").distinct()
            new = _cut(back.join(members, "item", "left_anti"))
            members = _cut(members.union(new))
        found.append(members)
        ends = [members.select(F.col("item").alias(c)) for c in ("src", "dst")]
        core = _core(own.join(ends[0], "src", "left_anti").join(ends[1], "dst", "left_anti"))
    if not found:
        return edges.select(F.col("src").alias("item"), F.col("dst").alias("loop")).limit(0)
    members = reduce(DataFrame.union, found).toDF("item", "loop")
    several = members.groupBy("loop").count().where("count > 1")  # an item between loops is alone
    return _cut(members.join(several, "loop", "left_semi").select("item", "loop"))


def find_cycles(edges: DataFrame) -> DataFrame:
    """(item_no, cycle_len): items that reach themselves, with the shortest loop length.

    All items look for their way back at once, within their component. One that has found it
    stops, so what is kept between steps is the current front only.
    """
    loops = strong_components(edges)
    inner = _cut(edges.join(loops.toDF("src", "loop"), "src").join(loops.toDF("dst", "other"), "dst")
                 .where("loop = other").select("src", "dst"))
    front, length, found = inner.toDF("start", "item"), 1, []
    while not front.isEmpty():
        length += 1
        reached = _cut(front.join(inner.toDF("item", "next"), "item").select(
            "start", F.col("next").alias("item")).distinct())
        back = reached.where("start = item").select(F.col("start").alias("item_no"), F.lit(length).alias("cycle_len"))
        found.append(back)
        front = _cut(reached.join(back.toDF("start", "n"), "start", "left_anti"))
    return reduce(DataFrame.union, found, inner.select(F.col("src").alias("item_no"), F.lit(0).alias("cycle_len")).limit(0))


def roll_up(own: DataFrame, built_in: DataFrame) -> DataFrame:
    """(parent_no, own_cost, sub_cost, total_cost) of every product in either table.

    ``own`` lists costs (parent_no, cost) that are added up per product; ``built_in`` holds
    routing rows of products that go into others. Each step costs the products whose parts are
    all costed, so there are as many steps as levels. Products on a loop, and those that contain
    one, are never reached and keep null costs.
    """
    edges = _cut(bom_edges(built_in))
    products = own.select("parent_no", "cost").unionByName(
        built_in.select("parent_no", F.lit(0.0).alias("cost"))).unionByName(
        built_in.select(F.col("part_no").alias("parent_no"), F.lit(0.0).alias("cost")))
    open_ = _cut(products.where("parent_no is not null").groupBy("parent_no").agg(
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("own_cost"))
        .join(edges.groupBy(F.col("src").alias("parent_no")).agg(F.count("*").alias("waiting")),
              "parent_no", "left")
        .withColumns({"waiting": F.coalesce("waiting", F.lit(0)), "sub_cost": F.lit(0.0)}))
    done = []
    while True:
        ready = _cut(open_.where("waiting = 0").select(
            "parent_no", "own_cost", "sub_cost", (F.col("own_cost") + F.col("sub_cost")).alias("total_cost")))
        if ready.isEmpty():
            break
        done.append(ready)
        added = ready.join(edges, ready["parent_no"] == edges["dst"]).groupBy(
            F.col("src").alias("parent_no")).agg(
            F.count("*").alias("costed"), F.sum(F.col("qty") * F.col("total_cost")).alias("added"))
        open_ = _cut(open_.where("waiting > 0").join(added, "parent_no", "left").select(
            "parent_no", "own_cost", (F.col("waiting") - F.coalesce("costed", F.lit(0))).alias("waiting"),
            (F.col("sub_cost") + F.coalesce("added", F.lit(0.0))).alias("sub_cost")))
    out = open_.select("parent_no", "own_cost", F.lit(None).cast("double").alias("sub_cost"),
                       F.lit(None).cast("double").alias("total_cost"))
    for level in done:
        out = out.unionByName(level)
    return out
