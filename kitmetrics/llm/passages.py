"""Lines and passages that repeat across documents, found by the digests of text units.

A unit is a line. Long lines are cut into several units where the words themselves
say so: before a word whose hash is the smallest among its neighbours. So a passage
that was copied into the middle of another line falls into the same units again after
a few words. Of all units with one digest the earliest stays, by document id and place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import recoded, text_steps
from kitmetrics.llm.units import cut
from kitmetrics.session import checkpoint_dir

UNIT_SCHEMA = ("doc_id long, text_key long, begin int, end int, line boolean, first boolean, "
               "high long, low long")
#: Neighbours on each side whose hashes a cut's hash must be below.
REACH = 4
#: Words of a unit at most; only monotonous text, whose hashes are equal, has such long ones.
UNIT_WORDS = 40
#: A digest of this share of all repeated units is frequent, so at most 10,000 are.
FREQUENT_SHARE = 1e-4
#: Documents without an id come after all others.
LAST_ID = 2**63 - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each line, the bounds of each line in the words, two hashes of each word."""
    lines = pc.split_pattern(pc.utf8_lower(recoded(texts)), "\n")
    split = pc.utf8_split_whitespace(lines.flatten())
    found, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    full = pc.binary_length(found).to_numpy(zero_copy_only=False) > 0
    bounds = np.concatenate([[0], np.cumsum(full)])[bounds - bounds[0]]
    coded = found.filter(pa.array(full)).dictionary_encode()
    known = b"".join(xxhash.xxh3_128_digest(x.encode()) for x in coded.dictionary.to_pylist())
    hashes = np.frombuffer(known, np.uint64).reshape(-1, 2)[coded.indices.to_numpy()]
    return np.repeat(np.arange(len(texts)), pc.list_value_length(lines).to_numpy()), bounds, hashes


def _unit_starts(words: np.ndarray, bounds: np.ndarray, min_words: int) -> np.ndarray:
    """Where units begin: at each line, and inside lines of at least ``min_words`` words."""
    lengths = np.diff(bounds)
    place = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
    left = np.repeat(lengths, lengths) - place
    pairs = words.copy()
    pairs[1:] += words[:-1] * np.uint64(0x9E3779B97F4A7C15)
    pairs = _mixed(pairs)
    lowest = (place > REACH) & (left > REACH) & (place + left >= min_words)
    for k in range(1, REACH + 1):
        lowest[k:] &= pairs[k:] < pairs[:-k]
        lowest[:-k] &= pairs[:-k] < pairs[k:]
    starts = np.flatnonzero(lowest | (place == 0))
    sizes = np.diff(np.append(starts, len(words)))
    parts = -(-sizes // UNIT_WORDS)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(starts, parts) + within * UNIT_WORDS


def text_units(docs: DataFrame, min_words: int) -> DataFrame:
    """A row per unit of (doc_id, text_key, text): its words' places and its digest.

    ``line`` tells whether the unit is a whole line, ``first`` whether it is the first
    one with its digest in the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            owner, bounds, words = _split(batch["text"])
            if not len(words):
                continue
            starts = _unit_starts(words[:, 0], bounds, min_words)
            ends = np.append(starts[1:], len(words))
            place = np.arange(len(words)) - np.repeat(starts, ends - starts)
            digest = np.add.reduceat(_mixed(words + _mixed(place.astype(np.uint64) + np.uint64(1))[:, None]), starts)
            line = np.searchsorted(bounds, starts, side="right") - 1
            row = owner[line]
            whole = (starts == bounds[line]) & (ends == bounds[line + 1])
            base = bounds[np.searchsorted(owner, row)]
            repeated = pd.DataFrame({"row": row, "high": digest[:, 0], "low": digest[:, 1]}).duplicated()
            owners = batch.select(["doc_id", "text_key"]).take(pa.array(row))
            yield pa.record_batch(
                [*owners.columns, pa.array((starts - base).astype(np.int32)),
                 pa.array((ends - base).astype(np.int32)), pa.array(whole), pa.array(~repeated.to_numpy()),
                 pa.array(digest[:, 0].astype(np.int64)), pa.array(digest[:, 1].astype(np.int64))],
                ["doc_id", "text_key", "begin", "end", "line", "first", "high", "low"])

    return docs.mapInArrow(run, UNIT_SCHEMA)


def _later_units(units: DataFrame, kept: DataFrame) -> DataFrame:
    """The units whose digest an earlier place has.

    Frequent digests, bounded in number, go to every task. Their units then get a key
    of their own in the other digests' join, so that none of its tasks gets them all.
    """
    total = kept.agg(F.coalesce(F.sum("places"), F.lit(0))).first()[0]
    frequent = F.col("places") >= max(2, FREQUENT_SHARE * total)
    hot = kept.where(frequent).select("high", "low", F.col("kept_id").alias("hot_id"))
    rest = kept.where(~frequent).select(F.col("high").alias("key"), "low", "kept_id")
    met = units.join(F.broadcast(hot), ["high", "low"], "left").withColumn(
        "key", F.when(F.col("hot_id").isNull(), F.col("high")).otherwise(F.xxhash64("text_key", "begin")))
    keeper = F.coalesce("hot_id", "kept_id")
    return met.join(rest, ["key", "low"], "left").where(
        keeper.isNotNull() & ~((F.col("doc_id") == keeper) & F.col("first")))


def _offsets(text: Column, units: Column, min_words: int) -> Column:
    """Starts and stops, in characters, of what goes: runs of units that follow each other.

    ``units`` has the first word, the end and whether it is a line of each unit, in
    order. Parts of lines only go in runs of ``min_words``. The white space before a run
    goes too, but no line break that ends another line.
    """
    @F.pandas_udf("array<int>")
    def run(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for value, places in zip(texts, found, strict=True):
            if value is None or places is None:
                out.append(None)
                continue
            runs: list[list[int]] = []
            table = np.array(places).reshape(-1, 3).tolist()
            for begin, end, _ in table:
                if runs and begin == runs[-1][1]:
                    runs[-1][1] = end
                else:
                    runs.append([begin, end])
            long = [x for x in runs if x[1] - x[0] >= min_words]
            inside = {x for begin, end in long for x in range(begin, end)}
            long += [[begin, end] for begin, end, line in table if line and begin not in inside]
            words = [x.span() for x in re.finditer(r"\S+", value)] if long else []
            spans = []
            for begin, end in sorted(long):
                before = words[begin - 1][1] if begin else 0
                after = words[end][0] if end < len(words) else len(value)
                start = max(before, value.rfind("\n", before, words[begin][0]) + 1)
                stop = value.find("\n", words[end - 1][1], after)
                if stop < 0:
                    stop = words[end - 1][1] if end < len(words) else after
                spans += [start, stop]
            out.append(spans or None)
        return pd.Series(out, dtype=object)

    return run(text, units)


def without_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, text, removed) per document, without lines and passages an earlier place has.

    White space and case don't tell words apart. A repeated line goes however short it
    is. Within a line of at least ``min_words`` words, repeated parts go that have as many
    words together with the repeated units next to them; a copy that starts or ends inside
    a line keeps some words there. ``removed`` has the start and stop of each removed
    passage in the original text, one after the other, and is null if nothing goes.

    Of equal documents the one with the smallest id stays, the others may end up empty,
    but stay as rows. A null text stays null. Rows that share a ``doc_id``, or have none,
    take nothing from each other; those without one come after all others.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    units = text_units(texts.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID))), min_words)
    kept = units.groupBy("high", "low").agg(
        F.min("doc_id").alias("kept_id"), F.count("*").alias("places")).where("places > 1").checkpoint()
    spans = _later_units(units, kept).groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_set(F.struct("begin", "end", F.col("line").cast("int").alias("line")))).alias("units"),
    ).select(F.col("doc_id").alias("owner"), F.col("text_key").alias("owner_key"), F.flatten(F.transform(
        "units", lambda x: F.array(x["begin"], x["end"], x["line"]))).alias("units"))
    found = texts.join(spans, (F.coalesce("doc_id", F.lit(LAST_ID)) == F.col("owner")) & (
        F.col("text_key") == F.col("owner_key")), "left").withColumn(
        "removed", _offsets(F.col("text"), F.col("units"), min_words))
    return found.select("doc_id", cut(F.col("text"), F.col("removed")).alias("text"), "removed")
