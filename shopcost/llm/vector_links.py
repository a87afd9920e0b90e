"""Near-duplicate vectors by counting collisions of one-dimensional projections.

Vectors at a small angle lie close together on any line. Every vector is projected on ``LINES``
random lines; on each sorted line, the vectors in a window centred on a query collide with it.
Pairs that collide on enough lines are verified by their cosine in double precision. The least
count follows from the wanted recall: at the threshold, a pair passes with ``RECALL`` probability.

Equal vectors are merged first. All vectors of a label are compared with each other, so whether a
pair is found depends on its two vectors only, however many others there are. Each label is dealt
out as pairs of cells of at most ``CELL`` vectors; no task holds more than two cells, and it returns
counts and links that connect their vectors, never all pairs. The work grows with the square of a
label's distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.llm.components import components
from shopcost.session import shared_dir

LINES, WINDOW, RECALL = 64, 0.2, 0.999
#: Vectors that travel together, and those of them that are compared at once
CELL, BLOCK = 16_384, 2048
#: A label has so many cells at least, unless these would be smaller than a block
CELLS = 8


def _within(distance: float, window: float) -> float:
    """Probability that two unit vectors so far apart project within ``window`` of each other."""
    return math.erf(window / distance / math.sqrt(2)) if distance else 1.0


def least_count(threshold: float) -> int:
    """Collisions that a pair at the threshold reaches with a probability of ``RECALL``."""
    p = _within(math.sqrt(2 - 2 * threshold), WINDOW)
    missed = 0.0
    for count in range(LINES + 1):
        missed += math.comb(LINES, count) * p ** count * (1 - p) ** (LINES - count)
        if missed > 1 - RECALL:
            return count
    return LINES


def unit(vectors: list) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _lines(dimensions: int, n: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal((dimensions, n))


def links(queries: np.ndarray, others: np.ndarray, threshold: float
          ) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the numbers of the other vectors with a cosine of the threshold or more."""
    lines = _lines(queries.shape[1], LINES, 1)
    at, along = queries @ lines, others @ lines
    collisions = np.zeros((len(queries), len(others)), np.uint8)
    for k in range(LINES):
        order = np.argsort(along[:, k])
        line = along[order, k]
        first = np.searchsorted(line, at[:, k] - WINDOW)
        last = np.searchsorted(line, at[:, k] + WINDOW, side="right")
        for row, a, b in zip(collisions, first, last, strict=True):
            row[order[a:b]] += 1
    enough = least_count(threshold)
    for q, row in enumerate(collisions):
        near = np.flatnonzero(row >= enough)
        yield q, near[others[near] @ queries[q] >= threshold]


def compared(ids: np.ndarray, copies: np.ndarray, x: np.ndarray, split: int, threshold: float
             ) -> Iterator[tuple[int, int, int]]:
    """(vector, number of vectors linked here, a vector it is connected with) of one task.

    Vectors from ``split`` on are a second cell, compared only with the first; 0 means that
    there is one cell, compared with itself.
    """
    n = len(ids)
    count, group = np.zeros(n, np.int64), np.arange(n)
    end = split or n
    for a in range(0, end, BLOCK):
        for b in range(split, n, BLOCK):
            for q, near in links(x[a:min(a + BLOCK, end)], x[b:b + BLOCK], threshold):
                q, near = q + a, near + b
                near = near[near != q]
                if len(near):
                    count[q] += copies[near].sum()
                    if split:
                        count[near] += copies[q]
                    met = np.unique(np.append(group[near], group[q]))
                    if len(met) > 1:
                        group[np.isin(group, met)] = met[0]
    for k in np.flatnonzero(count):
        yield int(ids[k]), int(count[k]), int(ids[group[k]])


def linked_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``threshold``.

    ``vectors`` has vec_id, embedding (an array of numbers) and label. Returns one row per row:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest vec_id
    reachable by links) and ``kept`` (true where both ids are equal).

    Vectors with a null label, null, empty or zero vectors and those with null or non-finite
    components link with nothing, and neither do vectors of different length. Rows that repeat a
    vec_id count as vectors of their own. Other columns are ignored. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    fit = F.col("label").isNotNull() & F.expr(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)")
    vectors = vectors.select("vec_id", "label", "embedding", F.coalesce(fit, F.lit(False)).alias("fit"))
    distinct = vectors.where("fit and vec_id is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("one"), F.count("*").alias("copies")).checkpoint()
    celled = distinct.withColumn("set", F.xxhash64("label", F.size("embedding")))
    most = F.greatest(F.ceil(F.col("n") / CELL), F.least(F.ceil(F.col("n") / BLOCK), F.lit(CELLS)))
    sizes = celled.groupBy("set").agg(F.count("*").alias("n")).where("n > 1").select(
        "set", most.cast("int").alias("cells"))
    tasks = (celled.join(sizes, "set")
             .withColumn("mine", F.pmod(F.xxhash64("one"), F.col("cells")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
             .select("one", "copies", "embedding",
                     F.xxhash64("set", F.least("mine", "other"), F.greatest("mine", "other")).alias("task"),
                     (F.col("mine") > F.col("other")).alias("later"),
                     (F.col("mine") != F.col("other")).alias("two")))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(parts: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(parts)
            split = int((~rows["later"]).sum()) if rows["two"].iloc[0] else 0
            if len(rows) < 2 or rows["two"].iloc[0] and not 0 < split < len(rows):
                return pd.DataFrame({"one": [], "links": [], "root": []}, dtype="int64")
            return pd.DataFrame(
                compared(rows["one"].to_numpy(), rows["copies"].to_numpy(), unit(list(rows["embedding"])),
                         split, threshold),
                columns=["one", "links", "root"], dtype="int64")

        open_parts: list[pd.DataFrame] = []
        for batch in batches:
            for task, part in batch.groupby("task", sort=False):
                if open_parts and open_parts[0]["task"].iloc[0] != task:
                    yield found(open_parts)
                    open_parts = []
                open_parts.append(part)
        if open_parts:
            yield found(open_parts)

    met = tasks.repartition("task").sortWithinPartitions("task", "later").mapInPandas(
        linked, "one long, links long, root long").checkpoint()
    counts = met.groupBy("one").agg(F.sum("links").alias("links"))
    groups = components(met, "one", "root").withColumnRenamed("id", "one")
    judged = distinct.join(counts, "one", "left").join(groups, "one", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "one").alias("component_id"))
    usable = F.col("fit") & F.col("vec_id").isNotNull()
    return vectors.where(usable).join(judged, ["label", "embedding"]).select(
        "vec_id", "n_links", "component_id").unionByName(vectors.where(~usable).select(
            "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
