"""Exact duplicate documents by sorting their text.

Sampled splitters deal the normalised texts out by range, each task sorts its
share (Spark spills what exceeds memory), so equal texts lie side by side, and
a window over the whole text compares neighbours and closes a group where they
differ. Texts are equal if they are the same after lower-casing A-Z.

Ranges go by the first characters and a hash of the rest, so the samples stay
small whatever the texts' length. A text with many copies is cut into runs that
several tasks sort; a last step joins the runs, again by their whole text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.session import checkpoint_dir

#: Copies of one text that a run holds, about.
RUN_ROWS = 256
#: Most rows (of 16 bytes) in the table of frequent texts that is sent to every task.
BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def exact_duplicate_groups(docs: DataFrame, keep_largest_id: bool = False) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) per document.

    ``keep_id`` is the document that stays of each group of equal texts: the one
    with the smallest ``doc_id``, or the largest if ``keep_largest_id``. All empty
    and null texts are equal. ``text_sha256`` is of the normalised text. Rows with the
    same ``doc_id``, or without one, count one by one.
    """
    checkpoint_dir(docs.sparkSession)
    picked = F.max if keep_largest_id else F.min
    texts = docs.select(F.col("doc_id").cast("long"), lower_ascii(F.col("text")).alias("body"))
    texts = texts.withColumn("digest", F.xxhash64("body"))
    frequent = texts.groupBy("digest").count().where(F.col("count") > RUN_ROWS).select(
        "digest", F.ceil(F.col("count") / RUN_ROWS).alias("runs")).checkpoint()
    if frequent.count() <= BROADCAST_ROWS:
        frequent = F.broadcast(frequent)
    run = F.pmod(F.xxhash64("doc_id"), F.coalesce("runs", F.lit(1)))
    dealt = (
        texts.join(frequent, "digest", "left")
        .select("doc_id", "body", "digest", F.substring("body", 1, 32).alias("head"),
                run.alias("run"), F.col("runs").isNotNull().alias("in_runs"))
        .repartitionByRange("head", "digest", "run")
    )
    same = Window.partitionBy("head", "digest", "run", "body")
    rows = dealt.select(
        "doc_id", F.sha2("body", 256).alias("text_sha256"), "in_runs", "body",
        "run", picked("doc_id").over(same).alias("run_keep"), F.count("*").over(same).alias("run_size"),
        F.row_number().over(same.orderBy("doc_id")).alias("place"),
    ).withColumn("body", F.when(F.col("in_runs") & (F.col("place") == 1), F.col("body"))).drop(
        "in_runs", "place").checkpoint()
    runs = rows.where("body is not null")
    groups = runs.groupBy("body").agg(picked("run_keep").alias("keep_id"),
                                      F.sum("run_size").alias("group_size")).checkpoint()
    joined = runs.select("body", "text_sha256", "run").join(groups, "body").drop("body").checkpoint()
    keep_id = F.coalesce("keep_id", "run_keep")
    return rows.drop("body").join(joined, ["text_sha256", "run"], "left").select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        (F.col("doc_id") == keep_id).alias("kept"), "text_sha256")
