"""A training corpus from raw documents, in stages that each write their result.

Toxic documents go, then the lines that a source repeats on many pages, all but one
of each group of near duplicates, and documents with benchmark passages. What stays
is encoded as SentencePiece ids. ``STAGES`` can also be run one by one: each stage
takes the documents that the one before it kept.

Stages decide by the text, so ids may be missing or repeated: equal texts share their
fate, and different texts with one id don't. Of equal rows and of near duplicates, the
row with the smallest id stays.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitmetrics.llm.phrase_index import benchmark_matches
from kitmetrics.llm.pieces import encode_documents, load_vocabulary
from kitmetrics.llm.queries import vocabulary_file
from kitmetrics.llm.simhash import near_duplicate_groups
from kitmetrics.llm.site_lines import same_text, site_line_spans
from kitmetrics.llm.toxicity import score_with, toxicity_model
from kitmetrics.llm.units import cut
from kitmetrics.session import checkpoint_dir
from kitmetrics.sources.tables import table_path


def texts_of(docs: DataFrame) -> DataFrame:
    """``docs`` with a hash of the text as ``doc_id``."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def without_texts(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` without the texts whose hashes are the ``doc_id`` of ``found``."""
    return docs.join(found, F.xxhash64(docs["text"]) == found["doc_id"], "left_anti")


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, doesn't reject."""
    model = toxicity_model(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return without_texts(docs, score_with(texts_of(docs), model).where("predicted = 1"))


def drop_site_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages.

    Copies keep their text here; the next stage keeps one of them.
    """
    spans = site_line_spans(docs, docs["source"], spare_copies=True)
    text = cut(docs["text"], spans["removed"])
    changed = {"text": text, "n_chars": F.char_length(text).cast(docs.schema["n_chars"].dataType)}
    return docs.join(spans, same_text(docs, spans), "left").select(
        *[changed.get(x, docs[x]).alias(x) for x in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    own_id = F.coalesce(docs["doc_id"].cast("long"), F.lit(2**63 - 1))
    owners = docs.groupBy(F.xxhash64("text").alias("text_key")).agg(F.min(own_id).alias("own_id"))
    groups = near_duplicate_groups(texts_of(docs)).groupBy("doc_id").agg(F.min("component_id").alias("component"))
    kept = owners.join(groups, owners["text_key"] == groups["doc_id"]).groupBy("component").agg(
        F.min(F.struct("own_id", "text_key")).alias("kept")).select("kept.*")
    return docs.join(kept, (F.xxhash64(docs["text"]) == kept["text_key"]) & (own_id == kept["own_id"]),
                     "left_semi").dropDuplicates(["doc_id", "text"])


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    found = benchmark_matches(texts_of(docs), spark.read.parquet(table_path(sf_dir, "benchmark")))
    return without_texts(docs, found.where(F.size("hits") > 0))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, load_vocabulary(vocabulary_file()))


STAGES = [
    ("toxicity", keep_clean),
    ("site lines", drop_site_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result.

    Each stage is written to the session's checkpoint folder and read again.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
