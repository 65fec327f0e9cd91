"""The corpus operators over a folder of tables, each as a function of session and folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kitmetrics.llm.collocations import find_collocations
from kitmetrics.llm.exact_copies import exact_duplicate_groups
from kitmetrics.llm.filter_audit import audit_filters
from kitmetrics.llm.hidden_markov import score_texts
from kitmetrics.llm.minhash import near_duplicate_sets
from kitmetrics.llm.passages import without_repeated_passages
from kitmetrics.llm.personal_data import KINDS, find_personal_data, span_names
from kitmetrics.llm.phrase_index import benchmark_matches
from kitmetrics.llm.pieces import encode_documents, load_vocabulary
from kitmetrics.llm.simhash import near_duplicate_groups
from kitmetrics.llm.site_lines import without_site_lines
from kitmetrics.llm.toxicity import score_toxicity
from kitmetrics.sources.tables import table_path


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the ``part`` of ``parts`` that no model learns from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    labels = _table(spark, base, "labels").where(~held_out(5, 0))
    scores = score_toxicity(_table(spark, base, "documents"), labels)
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def site_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that its source repeats on many of its pages."""
    return without_site_lines(_table(spark, base, "documents"), F.col("source"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, base, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def vocabulary_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sentence_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    return encode_documents(_table(spark, base, "documents"), load_vocabulary(vocabulary_file()))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    found = find_personal_data(_table(spark, base, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id", *[count(x).alias(f"n_{x}") for x in ("email", "ip", "card", "phone")],
        F.sha2(span_names(F.col("base")), 256).alias("base_sha256"),
        span_names(F.col("spans")).alias("spans"))


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return without_repeated_passages(_table(spark, base, "documents"))


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document is made of benchmark passages, and of which items."""
    found = benchmark_matches(_table(spark, base, "documents"), _table(spark, base, "benchmark"))
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Group of equal texts of every document; the newest (largest id) stays."""
    return exact_duplicate_groups(_table(spark, base, "documents"), keep_largest_id=True)


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document; a seventh of them is held out of the training."""
    held = held_out(7, 2)
    return score_texts(_table(spark, base, "documents"), ~held).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def shingle_set_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group of documents that share most of their word pairs, for every document."""
    return near_duplicate_sets(_table(spark, base, "documents"), shingle_words=2)


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words belong together, best first."""
    return find_collocations(_table(spark, base, "documents"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, in every order."""
    return audit_filters(_table(spark, base, "documents"), F.col("source"), _table(spark, base, "labels"))
