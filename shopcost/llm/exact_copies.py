"""Exact deduplication of texts with keyed streaming state.

Fingerprints of the texts (digest, stable identifier, place of the content) flow through a
streaming aggregate whose state is keyed by digest, lies on disk (RocksDB) and never expires.
The state keeps for each digest the smallest identifier and where its text lies. Rows that hit
a digest seen before are then compared byte by byte: only texts of such digests are read
again, and equal texts are merged within each task before any shuffle, so a group holding a
third of all rows becomes one row per task.

A checkpoint folder given by the caller makes the state last: the next run over a folder of
fingerprints takes only the files added since and keeps judging against all earlier texts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcost.session import shared_dir

#: Each run of ASCII white space counts as one space.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: State on disk, without space reserved ahead for each of many small stores.
_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text that is compared; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def fingerprints(docs: DataFrame, digest_bits: int = 256) -> DataFrame:
    """Digest, identifier, place and compared text of each row of ``docs``, read from files."""
    place = docs.metadataColumn("_metadata")
    text = normalised(docs["text"])
    return docs.select(F.substring(F.unhex(F.sha2(text, 256)), 1, digest_bits // 8).alias("digest"),
                       docs["doc_id"].alias("doc_id"), place["file_path"].alias("file"),
                       place["row_index"].alias("row"), text.alias("text"))


def _identifier() -> Column:
    """Orders rows by doc_id, null last, and rows that repeat a doc_id by their place."""
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "file", "row")


def update_state(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    """Run all new fingerprint files of ``folder`` through the state kept in ``checkpoint``.

    Returns the state: ``digest``, ``first`` (the identifier that stays) and ``size``.
    """
    stream = spark.readStream.schema(spark.read.parquet(folder).schema).parquet(folder)
    state = stream.groupBy("digest").agg(F.min(_identifier()).alias("first"),
                                         F.count("*").alias("size"))
    before = {key: spark.conf.get(key, None) for key in _STATE}
    for key, value in _STATE.items():
        spark.conf.set(key, value)
    try:
        query = (state.writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
        kept = spark.read.format("statestore").load(checkpoint)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    first, size = kept.schema["value"].dataType.names
    return kept.select("key.digest", F.col("value")[first].alias("first"),
                       F.col("value")[size].alias("size"))


def exact_copies(docs: DataFrame, checkpoint: str | None = None, digest_bits: int = 256
                 ) -> DataFrame:
    """One row per row of ``docs`` (read from files; columns doc_id and text).

    Returns ``digest``, ``doc_id``, ``file``, ``row`` (where the row lies), ``keep_id`` (the
    smallest doc_id among equal texts), ``group_size`` and ``kept`` (true for one row of each
    group). Texts are equal when identical after white space is normalised.

    A null text equals an empty one. A null doc_id sorts last; of rows that repeat a doc_id,
    the first in file order stays. Other columns are ignored. An empty table gives no rows.
    Texts that share a digest without being equal, as short digests would have, are told
    apart by their bytes.
    """
    spark = docs.sparkSession
    work = f"{shared_dir(spark)}/exact-copies-{uuid.uuid4().hex}"
    texts = fingerprints(docs, digest_bits)
    texts.drop("text").write.parquet(f"{work}/fingerprints")
    rows = spark.read.parquet(f"{work}/fingerprints")
    state = update_state(spark, f"{work}/fingerprints", checkpoint or f"{work}/state").checkpoint()

    hits = state.where("size > 1").select("digest")
    equal = (texts.join(hits, "digest", "left_semi").groupBy("text")
             .agg(F.min(_identifier()).alias("first"), F.count("*").alias("size"),
                  F.min("digest").alias("digest")))
    equal = equal.select("digest", F.sha2("text", 512).alias("bytes"), "first", "size").checkpoint()
    clashes = equal.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1").select(
        "digest").checkpoint()
    judged = rows.join(state, "digest")
    if not clashes.isEmpty():
        apart = texts.join(clashes, "digest", "left_semi").withColumn("bytes", F.sha2("text", 512))
        judged = judged.join(clashes, "digest", "left_anti").unionByName(
            apart.drop("text").join(equal, ["digest", "bytes"]).drop("bytes"))
    return judged.select(
        "digest", "doc_id", "file", "row", F.col("first.doc_id").alias("keep_id"),
        F.col("size").alias("group_size"),
        ((F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))).alias("kept"))


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` (read from files) with one row of each group of equal texts, all columns kept."""
    copies = exact_copies(docs).where("not kept").select("file", "row")
    place = docs.metadataColumn("_metadata")
    return docs.join(copies, (place["file_path"] == copies["file"])
                     & (place["row_index"] == copies["row"]), "left_anti")
