"""Learned standard welding times.

Welding time of a job is a fixed setup plus minutes per unit times the units done. The
setup is learned from the jobs of products whose standard time is known (the median of
job minutes minus label times units), then each product's minutes per unit is the median
of (job minutes - setup) / units over its own jobs. A scale factor learned on well-observed
labelled products corrects what is left. Medians come from ``percentile_approx`` grouped
by product, so no product's jobs are ever gathered in one place. The three columns of the log that
this needs are stored once, so the log itself is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcost.session import shared_dir

MAX_JOB_SECONDS = 86400
MIN_TRAINING_JOBS = 5
ACCURACY = 10_000


def training_jobs(productive: DataFrame) -> DataFrame:
    """(parent_no, minutes, units) of kept productive jobs lasting 0 to 86400 seconds."""
    return (productive.filter(F.col("parent_no").isNotNull()
                              & F.col("duration_s").between(0, MAX_JOB_SECONDS))
            .select("parent_no", (F.col("duration_s") / 60.0).alias("minutes"),
                    F.col("done_qty").alias("units")))


def std_labels(parsed: DataFrame) -> DataFrame:
    """(parent_no, label): mean of a product's valid positive standard minutes."""
    return (parsed.filter(F.col("valid") & (F.col("std_minutes") > 0))
            .groupBy("parent_no").agg(F.avg("std_minutes").alias("label")))


def estimate_std_minutes(productive: DataFrame, parsed: DataFrame,
                         train_parents: DataFrame | None = None) -> DataFrame:
    """(parent_no, jobs, est_minutes, labelled) for every product with usable jobs.

    ``train_parents`` (one column ``parent_no``) limits which labelled products the setup
    and scale are learned from, for held-out checks; by default all labelled products are.
    """
    shared_dir(productive.sparkSession)
    jobs = training_jobs(productive).checkpoint()
    labels = std_labels(parsed)
    train = labels if train_parents is None else labels.join(train_parents, "parent_no",
                                                             "left_semi")
    labelled_jobs = jobs.join(train, "parent_no")
    setup = labelled_jobs.agg(F.percentile_approx(
        F.col("minutes") - F.col("label") * F.col("units"), 0.5, ACCURACY)).first()[0]
    setup = float(setup or 0.0)
    raw = (jobs.groupBy("parent_no")
           .agg(F.count(F.lit(1)).alias("jobs"),
                F.percentile_approx((F.col("minutes") - F.lit(setup)) / F.col("units"), 0.5,
                                    ACCURACY).alias("raw")))
    scale_row = (raw.filter(F.col("jobs") >= MIN_TRAINING_JOBS).join(train, "parent_no")
                 .filter(F.col("raw") > 0)
                 .agg(F.percentile_approx(F.col("label") / F.col("raw"), 0.5, ACCURACY),
                      F.percentile_approx("label", 0.5, ACCURACY)).first())
    scale = float(scale_row[0] or 1.0)
    fallback = float(scale_row[1] or 1.0)
    est = F.col("raw") * F.lit(scale)
    out = raw.join(labels.select("parent_no", F.lit(True).alias("labelled")), "parent_no",
                   "left")
    return out.select(
        "parent_no", F.col("jobs").cast("bigint").alias("jobs"),
        F.when(est > 0, est).otherwise(F.lit(fallback)).alias("est_minutes"),
        F.coalesce(F.col("labelled"), F.lit(False)).alias("labelled"))


def minutes_with_estimates(parsed: DataFrame, learned: DataFrame) -> DataFrame:
    """(std_parent, m, estimated): valid positive standard rows, else the learned minutes."""
    valid = (parsed.filter(F.col("valid") & (F.col("std_minutes") > 0))
             .select(F.col("parent_no").alias("std_parent"),
                     F.col("std_minutes").cast("double").alias("m"),
                     F.lit(False).alias("estimated")))
    filled = (learned.join(valid, learned["parent_no"] == valid["std_parent"], "left_anti")
              .select(F.col("parent_no").alias("std_parent"), F.col("est_minutes").alias("m"),
                      F.lit(True).alias("estimated")))
    return valid.unionByName(filled)
