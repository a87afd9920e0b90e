"""Spark session settings that the costing jobs are designed for.

Adaptive execution does the physical choices the plans leave open: it turns a shuffle join
into a broadcast when the measured side is small, splits skewed join partitions (one nest
program can hold a large share of all laser runs) and coalesces small shuffle outputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "shopcost", master: str | None = None,
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings above.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so one shuffle
    partition holds about 128-256 MB at the target scale; adaptive execution coalesces
    the partitions that come out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their lineage cuts, stores and reports below it. When the setting is
    absent (a local session), a folder under the SQL warehouse is used and registered
    as the checkpoint folder, so ``DataFrame.checkpoint()`` works as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = warehouse.rstrip("/") + "/shopcost-checkpoints"
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """``rows`` as written to the shared folder, for a reduced table that later steps join.

    Spark knows the size of files, so it sends a small table to all tasks without dealing out
    the other side, and steps that use it several times don't plan and run its making each time.
    """
    folder = f"{shared_dir(rows.sparkSession)}/stored-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def output_root(spark: SparkSession) -> str:
    """Where job outputs live that later applications take up again.

    The folder configured in ``spark.checkpoint.dir`` itself: Spark gives each application a
    new folder below it for lineage cuts, which the next application doesn't know.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return (configured or shared_dir(spark)).rstrip("/")
