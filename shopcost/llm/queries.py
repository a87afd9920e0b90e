"""The corpus operators applied to whole tables of a folder, one query each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcost.llm import domain_score as domain
from shopcost.llm import exact_copies as copies
from shopcost.llm import language, licenses, mixing, packing, phrases, token_links, web_archive
from shopcost.llm import near_copies as near
from shopcost.llm import toxicity as toxic
from shopcost.llm import vector_links as vectors
from shopcost.session import shared_dir

#: Documents with this probability of being toxic, or more, count as toxic.
TOXIC = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def vocabulary() -> dict[bytes, int]:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return packing.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.pack(_table(spark, folder, "documents"), vocabulary())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each document, among those with equal text."""
    found = copies.exact_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of sources in the proportions 5, 2, 1 takes."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates of each document, and whether it stays."""
    return near.near_copies(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of each document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = toxic.fit(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxic.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The record of each page after writing all pages to web archives and reading them back."""
    archives = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    web_archive.write_archives(_table(spark, folder, "pages"), archives)

    def page(record: str) -> Column:
        return F.nullif(F.substring_index(record, ":", -1), F.lit("")).cast("long")

    found = web_archive.read_archives(spark, archives).where("problem is null")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", page("refers_to").alias("refers_to"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document: exact places of three phrases, and labels of all."""
    exact = list(licenses.NOTICES)[:3]
    found = licenses.find_notices(_table(spark, folder, "documents")).withColumn(
        "base", F.filter("found", lambda x: x["notice"].isin(exact) & (x["edits"] == 0)))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(places)["label"])), ",")

    closeness = F.transform("found", lambda x: 1 - x["edits"] / F.length(x["notice"]))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(F.col("base")["first_word"]).alias("first_word"),
        F.array_max(F.col("base")["first_word"]).alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings within each label."""
    return vectors.linked_vectors(_table(spark, folder, "embeddings"))


def domain_score(spark: SparkSession, folder: str) -> DataFrame:
    """How much nearer each document is to those labelled as good than to all documents."""
    docs = _table(spark, folder, "documents")
    good = _table(spark, folder, "labels").where("quality = 1")
    return domain.score(docs, good)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document, and how usual their links are."""
    stored = f"{shared_dir(spark)}/aligned-{uuid.uuid4().hex}"
    aligned = token_links.aligned_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                         tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256").write.option(
        "compression", "zstd").parquet(stored)
    return token_links.with_link_counts(spark.read.parquet(stored))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learnt from three quarters of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = language.identify(docs.drop("lang"), language.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"),
                        F.col("confidence").alias("score"), "rejected")
