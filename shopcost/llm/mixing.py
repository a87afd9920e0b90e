"""Mixing of sources to target weights by Pareto order sampling.

Each source gets a share of the words that the mix shall hold. A share of more than the source
itself takes every document a certain number of whole times; what is left is drawn as a sample.
Every document has odds of inclusion that fall with its size, such that the expected words are
those wanted. It gets a random number u and the rank (u / (1 - u)) / (p / (1 - p)), its random
odds divided by the odds of its inclusion, and those with the smallest ranks are taken. After a
document that no longer fits, shorter ones fill the gap in the order of their ranks.

The random numbers are hashes, so reruns agree. The cut is found from sums over narrow ranges
of rank; only the range that holds it is looked at row by row, so a source with a third of
all documents is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopcost.session import shared_dir, stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Ranks are summed over this many ranges before the cut is looked for.
RANGES = 1 << 12


#: How often the gap that the last document too long for it left is filled with shorter ones.
FILLS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """The words that the mix shall take from each source.

    ``sizes`` holds ``source`` and ``source_size``. Sources in order of their code points, null
    last, take the weights in turn and split ``share`` times all words by weight; no target
    exceeds ``most`` times its source, and what is left over is split again. With the sources in
    order of size per weight, those up to some point are full and the others share the rest.
    One row per source is sorted here, whatever the number of documents.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    full = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    full = full.withColumn("cap", most * F.col("source_size"))
    filled = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything)
             - F.sum("cap").over(everything) + F.sum("cap").over(rest)) / F.sum("weight").over(rest)
    levels = full.withColumn("level", level).withColumn(
        "level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
        .over(everything))
    return levels.select("source", "source_size", F.when(
        F.col("level").isNull(), F.col("cap")).otherwise(
        F.least(F.col("cap"), F.col("level") * F.col("weight"))).alias("target"))


def inclusion_odds(wanted: Column, words: Column, squares: Column, longest: Column, size: Column) -> Column:
    """The odds of a document of ``size`` words to be drawn for ``wanted`` of its source's ``words``.

    The probability falls in a straight line with size around the share of words wanted. Its slope is
    half of the steepest that keeps all between 0 and 1, and the expected words are ``wanted``.
    """
    share, middle = wanted / words, squares / words
    slope = F.least((1 - share) / middle, F.coalesce(F.try_divide(share, longest - middle), F.lit(float("inf")))) / 2
    p = share + slope * (middle - size)
    return p / (1 - p)


def _drawn(rows: DataFrame, last: bool) -> DataFrame:
    """``rows`` with more of them drawn: those of the smallest ranks that fit what their source lacks.

    The first one that doesn't fit ends this, unless it is the ``last`` time and brings the words
    nearer to the target.
    """
    columns = rows.columns
    gaps = stored(rows.groupBy("source", "wanted").agg(
        F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0)).alias("got")).select(
        F.col("source").alias("gap_source"), (F.col("wanted") - F.col("got")).alias("gap")))
    fits = F.col("size") <= (2 if last else 1) * F.col("gap")
    rows = rows.join(gaps, F.col("source").eqNullSafe(F.col("gap_source"))).withColumn(
        "open", ~F.col("drawn") & (F.col("size") > 0) & (F.col("gap") > 0) & fits)

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.where("open").groupBy("source", "range", "gap").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    cuts = stored(ranges.where("before <= gap and before + words > gap").select(
        F.col("source").alias("cut_source"), F.col("range").alias("cut_range"), "before"))
    marked = rows.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")

    within = Window.partitionBy("source").orderBy("rank", "doc_id", "size", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    at_cut = F.col("open") & F.coalesce(F.col("range") == F.col("cut_range"), F.lit(False))
    before = F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))
    reach = F.col("size") / 2 if last else F.col("size")
    fitted = stored(marked.where(at_cut).select(
        F.col("row").alias("fitted_row"), (before + reach <= F.col("gap")).alias("fits"))).where("fits")
    below = F.col("open") & F.coalesce(F.col("range") < F.col("cut_range"), F.lit(True))
    return marked.join(fitted, F.col("row") == F.col("fitted_row"), "left").withColumn(
        "drawn", F.col("drawn") | below | F.col("fitted_row").isNotNull()).select(*columns).checkpoint()


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
        most: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document of ``docs`` (columns doc_id, text and source).

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of its
    source in the mix) and ``copies`` (0 to ``most``). The words taken from a source differ from
    its target by at most half a document, and by far less if it has short ones.

    A null text has no words, and documents without words are taken a certain number of whole
    times only. A null source is a source of its own. Rows that repeat a doc_id are drawn one by
    one. Other columns are ignored. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.monotonically_increasing_id().alias("row")).checkpoint()
    size = F.col("size").cast("double")
    totals = stored(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(size * size).alias("squares"), F.max("size").alias("longest")))
    targets = stored(source_targets(totals, weights, share, most).join(
        totals.select(F.col("source").alias("total_source"), "squares", "longest"),
        F.col("source").eqNullSafe(F.col("total_source"))).withColumn(
        "certain", F.when(F.col("source_size") > 0,
                          F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(most)))
        .otherwise(0).cast("int")).withColumn(
        "wanted", F.col("target") - F.col("certain") * F.col("source_size")).withColumnRenamed(
        "source", "target_source").drop("total_source"))

    # 52 bits of the hash, moved half a step so that u is never 0 or 1
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12) + 0.5) / float(1 << 52)
    odds = inclusion_odds(*[F.col(c) for c in ("wanted", "source_size", "squares", "longest", "size")])
    # The quotient x of the odds as x / (1 + x), which lies between 0 and 1 and keeps the order
    rank = F.when((F.col("wanted") > 0) & (F.col("size") > 0), u / (u + odds * (1 - u))).otherwise(1.0)
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).withColumn("rank", rank).select(
        *sized.columns, "source_size", "target", "certain", "wanted", "rank",
        F.least(F.floor(F.col("rank") * RANGES), F.lit(RANGES - 1)).cast("int").alias("range"),
        F.lit(False).alias("drawn"))
    for fill in range(FILLS + 1):
        rows = _drawn(rows, fill == FILLS)
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       (F.col("certain") + F.col("drawn").cast("int")).alias("copies"))


def mixed_rows(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` with these settings takes it.

    Rows that share doc_id, source and size are drawn together, so that each row can be told
    how often it comes. All columns stay as they are.
    """
    taken = mix(docs, **settings).groupBy("doc_id", "source", "size").agg(
        F.round(F.avg("copies")).cast("int").alias("copies")).select(
        F.struct("doc_id", "source", "size").alias("_key"), "copies")
    rows = docs.select(F.struct("*").alias("_row"), F.struct(
        "doc_id", "source", word_count(F.col("text")).alias("size")).alias("_key"))
    return rows.join(taken, "_key").where("copies > 0").select(
        "_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")
