"""Conversations rebuilt from messages that quote each other.

Lines that start with ``>`` are quoted, one level for each mark. Each paragraph of one level is a
passage. The text that a message quotes at level 1 stands as own text in the message it replies
to, so the hash of the normalised passage links both, also when only one paragraph is quoted. Short passages ("Thanks!") recur; for them the
passage quoted one level deeper decides where it is known, and otherwise the latest earlier message
that holds the passage.

The latest earlier message is found from maxima over blocks of consecutive messages, so a passage
that a third of all messages hold is neither paired with itself nor sorted in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopcost.session import shared_dir

#: Messages per block in the search for the latest earlier one.
BLOCK = 4096

PARSED = ("message_id long, body string, "
          "passages array<struct<level: int, place: int, hash: long, below: long>>")


def levels(text: str | None) -> list[tuple[int, str]]:
    """The runs of lines of one quote level in order, as (level, text without quote marks)."""
    found: list[tuple[int, list[str]]] = []
    for line in (text or "").splitlines():
        level, rest = 0, line
        while (mark := rest.lstrip(" \t")).startswith(">"):
            level, rest = level + 1, mark[1:]
        rest = rest.removeprefix(" ") if level else rest
        if found and (found[-1][0] == level or not rest.strip() and not level):
            found[-1][1].append(rest if found[-1][0] == level else "")
        else:
            found.append((level, [rest]))
    return [(level, "\n".join(lines).strip()) for level, lines in found if "".join(lines).strip()]


def passages(run: str) -> list[str]:
    """The paragraphs of a run of lines; blank lines part them."""
    return re.split(r"\n(?:[^\S\n]*\n)+", run)


def passage_hash(passage: str) -> int:
    """Hash of a passage without regard to case and white space."""
    return xxhash.xxh3_64_intdigest(" ".join(passage.casefold().split())) - (1 << 63)


def parse(messages: DataFrame) -> DataFrame:
    """Own text and passages of each message; ``below`` is the hash of the passage it answers.

    In a reply the quoted passage stands before the answer, and deeper quotes before shallower
    ones, so the last passage before a run of a lower level is what that run answers.
    """
    def parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                runs, found, before = levels(text), [], (0, None)
                for level, run in runs:
                    below = before[1] if before[0] == level + 1 else None
                    hashes = [passage_hash(p) for p in passages(run)]
                    if level < 2:
                        found += [{"level": level, "place": k, "hash": h, "below": below}
                                  for k, h in enumerate(hashes, len(found))]
                    before = level, hashes[-1]
                rows.append(("\n".join(run for level, run in runs if not level), found))
            yield pd.DataFrame(rows, columns=["body", "passages"]).assign(message_id=batch["message_id"])[
                ["message_id", "body", "passages"]]

    return messages.where("message_id is not null").select(
        F.col("message_id").cast("long").alias("message_id"), "text").mapInPandas(parsed, PARSED)


def _latest_holder(passages: DataFrame, key: list[str]) -> DataFrame:
    """For each quoted passage, the latest earlier message with an own passage of equal key."""
    rows = passages.select("message_id", "place", "level", F.xxhash64(*key).alias("key")).withColumn(
        "block", F.floor(F.col("message_id") / BLOCK))
    holder = F.when(F.col("level") == 0, F.col("message_id"))
    blocks = rows.groupBy("key", "block").agg(F.max(holder).alias("last")).withColumn(
        "before", F.max("last").over(Window.partitionBy("key").orderBy("block").rowsBetween(
            Window.unboundedPreceding, -1)))
    inside = Window.partitionBy("key", "block").orderBy("message_id").rangeBetween(
        Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max(holder).over(inside))
            .where("level = 1").join(blocks.select("key", "block", "before"), ["key", "block"])
            .select("message_id", "place", F.coalesce("near", "before").alias("holder")))


def conversations(messages: DataFrame) -> DataFrame:
    """Reply-ordered conversations from ``messages`` (columns message_id and text).

    Messages count as sent in the order of their ids. Returns one row per message: ``message_id``,
    ``parent_id`` (the message it replies to, or null), ``conversation_id`` (the first message),
    ``depth`` (replies since then; replies come after what they answer) and ``body`` (the text
    without quotes). A message that quotes several others replies to the one with most passages, or
    the latest of these.

    A null or empty text has an empty body and no links. Of rows that repeat a message_id, one
    stays; rows with a null one are left out. Other columns are ignored. An empty table gives no rows.
    """
    shared_dir(messages.sparkSession)
    parsed = parse(messages.groupBy("message_id").agg(F.max("text").alias("text"))).checkpoint()
    quoted = parsed.select("message_id", F.inline("passages"))
    exact = _latest_holder(quoted.where("below is not null"), ["hash", "below"])
    plain = _latest_holder(quoted, ["hash"])
    found = plain.join(exact.withColumnRenamed("holder", "exact"), ["message_id", "place"], "left").select(
        "message_id", F.coalesce("exact", "holder").alias("parent_id")).where("parent_id is not null")
    parents = found.groupBy("message_id", "parent_id").count().groupBy("message_id").agg(
        F.max_by("parent_id", F.struct("count", "parent_id")).alias("parent_id"))

    # Each round doubles the distance to the ancestor that an open message knows
    known = parsed.select("message_id").join(parents, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"),
        F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"),
        F.col("parent_id").isNotNull().alias("open")).checkpoint()
    while not known.where("open").isEmpty():
        above = known.where("depth > 0").select(
            F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("depth").alias("more"))
        known = known.where("not open").unionByName(
            known.where("open").join(above, "top", "left").select(
                "message_id", "parent_id", F.coalesce("higher", "top").alias("top"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("higher").isNotNull().alias("open"))).checkpoint()
    return known.join(parsed, "message_id").select(
        "message_id", "parent_id", F.col("top").alias("conversation_id"), "depth", "body")
