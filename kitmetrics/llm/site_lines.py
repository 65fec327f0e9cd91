"""Boilerplate lines, found by how many of a site's pages repeat them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.units import cut, text_units
from kitmetrics.session import checkpoint_dir


def site_line_spans(docs: DataFrame, host: Column, max_share: float = 0.02,
                    min_pages: int = 5, spare_copies: bool = False) -> DataFrame:
    """(doc_id, text_key, removed) per text that loses lines, as ``without_site_lines`` states.

    ``same_text`` joins them to the documents.
    """
    checkpoint_dir(docs.sparkSession)
    lines = text_units(docs, host, samples=spare_copies)
    sites = docs.groupBy(F.coalesce(host.cast("string"), F.lit("")).alias("site")).agg(
        F.count("*").alias("site_pages"))
    pages = F.count_distinct("sample") if spare_copies else F.sum(F.col("first").cast("long"))
    enough = F.least(F.lit(min_pages), F.floor(F.sqrt("site_pages")) + 1)
    boilerplate = (
        lines.groupBy("site", "digest").agg(pages.alias("pages")).where("pages > 1").join(sites, "site")
        .where((F.col("pages") >= enough) & (F.col("pages") > max_share * F.col("site_pages")))
        .select("site", "digest").checkpoint()
    )
    return (
        lines.select("doc_id", "text_key", "site", "start", "stop", "digest").join(boilerplate, ["site", "digest"])
        .groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("lines"))
        .select("doc_id", "text_key", F.flatten(F.transform(
            "lines", lambda x: F.array(x["start"], x["stop"]))).alias("removed"))
    )


def same_text(docs: DataFrame, spans: DataFrame) -> Column:
    """Whether ``spans`` belong to a row of ``docs``; its id may be missing or repeated."""
    return docs["doc_id"].cast("long").eqNullSafe(spans["doc_id"]) & (F.xxhash64(docs["text"]) == spans["text_key"])


def without_site_lines(docs: DataFrame, host: Column, max_share: float = 0.02,
                       min_pages: int = 5, spare_copies: bool = False) -> DataFrame:
    """(doc_id, text, removed) per document, without its site's boilerplate lines.

    A line is boilerplate on a host if more than ``max_share`` of the host's pages have
    it; repeats within a page count once. A few pages can share a line by chance, so
    ``min_pages`` must have it, or on a host of few pages more than their square root.
    ``removed`` has the start and stop of each removed line in the original text, one
    after the other, and is null if nothing goes. Pages without a host form one site. A
    page may end up empty, but stays, and a null text stays null. Ids may be missing or
    repeated.

    Copies of one page repeat all its lines. With ``spare_copies``, pages count by a
    sample of their words, which exact copies always share and near copies mostly.
    """
    spans = site_line_spans(docs, host, max_share, min_pages, spare_copies)
    return docs.join(spans, same_text(docs, spans), "left").select(
        docs["doc_id"].cast("long").alias("doc_id"), cut(docs["text"], spans["removed"]).alias("text"),
        spans["removed"])
