"""A stored positional index of documents, searched for the phrases of a test set.

The index is dealt out by document. A row is a segment of some documents and
holds, for each of its terms, the ascending positions where the term stands.
Segments are built and searched on their own, so nothing is shuffled by term and
a very frequent term is spread like the documents are.

A phrase is looked up from its rarest term: the other terms' positions, moved by
their offset in the phrase, are intersected with it one after the other, rarest
first. Where the order may differ, each term must stand within a distance of the
rarest one.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, recoded, text_steps, words
from kitmetrics.session import checkpoint_dir

#: Words are letters, digits and whatever isn't ASCII; every other character separates them.
_SEPARATORS = "".join(chr(x) for x in range(128) if chr(x) not in string.ascii_letters + string.digits)
WORDS = LOWER.translate(bytes.maketrans(_SEPARATORS.encode(), b" " * len(_SEPARATORS)))

INDEX_SCHEMA = ("segment long, doc_ids array<long>, doc_starts array<int>, terms array<string>, "
                "term_starts array<int>, positions array<int>")
#: Free positions after each document of a segment, so that no match reaches into the next one.
GAP = 64
#: Text bytes of a segment; a longer document is a segment of its own.
SEGMENT_BYTES = 8_000_000
#: Segments of a file. Parquet holds a hundred rows before it looks at their size, and Spark reads
#: thousands at once, so files of few rows are what bounds a task's memory.
FILE_SEGMENTS = 2
#: Items, and bytes of their texts, that tasks get at once; more are searched in several passes.
BLOCK_ITEMS = 20_000
BLOCK_BYTES = 20_000_000
#: Stands for a missing item id within a search.
NO_ID = -2**63


def write_index(docs: DataFrame, path: str) -> None:
    """Write the positional index of ``docs`` at ``path``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(text_steps(batches, size=SEGMENT_BYTES), first):
            bounds, tokens = words(recoded(batch["text"], WORDS))
            gaps = np.arange(len(bounds)) * GAP
            places = np.arange(len(tokens)) + np.repeat(gaps[:-1], np.diff(bounds))
            coded = tokens.dictionary_encode()
            codes = coded.indices.to_numpy()
            counts = np.bincount(codes, minlength=len(coded.dictionary))
            row = (batch["doc_id"], pa.array(bounds + gaps), coded.dictionary,
                   pa.array(np.concatenate([[0], np.cumsum(counts)])),
                   pa.array(places[np.argsort(codes, kind="stable")]))
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.int32(), pa.int32())
            yield pa.record_batch(
                [pa.array([segment]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x.cast(kind))
                                        for x, kind in zip(row, kinds, strict=True))],
                ["segment", "doc_ids", "doc_starts", "terms", "term_starts", "positions"])

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, INDEX_SCHEMA).write.option(
        "maxRecordsPerFile", FILE_SEGMENTS).parquet(path)


def phrase_match(postings: list[np.ndarray]) -> np.ndarray:
    """Where terms stand one after the other: the places of the first one.

    ``postings`` has the ascending places of each term, in the phrase's order.
    """
    order = sorted(range(len(postings)), key=lambda i: len(postings[i]))
    found = postings[order[0]] - order[0]
    for offset in order[1:]:
        others = postings[offset]
        at = np.minimum(np.searchsorted(others, found + offset), len(others) - 1)
        found = found[others[at] == found + offset]
        if not len(found):
            break
    return found


def near_match(postings: list[np.ndarray], distance: int) -> np.ndarray:
    """Where the rarest term has each other term at most ``distance`` words away."""
    rarest, *rest = sorted(postings, key=len)
    found = rarest
    for others in rest:
        low, high = (np.searchsorted(others, found + x, side) for x, side in (
            (-distance, "left"), (distance, "right")))
        found = found[low < high]
    return found


def phrase_windows(items: pd.DataFrame, size: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Windows of ``size`` words: the item of each, the distinct terms, a row of their numbers each.

    An item of fewer words, but not none, is one window, filled up with -1.
    """
    bounds, tokens = words(recoded(pa.array(items["text"], pa.string()), WORDS))
    coded = tokens.dictionary_encode()
    codes = np.concatenate([coded.indices.to_numpy(), np.full(size, -1)])
    owners, rows = [], []
    for item, start, stop in zip(items["item_id"], bounds[:-1], bounds[1:], strict=True):
        for at in range(start, max(start, stop - size) + (stop > start)):
            row = codes[at:at + size].copy()
            row[max(0, stop - at):] = -1
            owners.append(item)
            rows.append(row)
    return np.array(owners, np.int64), coded.dictionary, np.array(rows, np.int64).reshape(-1, size)


def search_index(spark: SparkSession, path: str, items: pd.DataFrame, size: int,
                 distance: int) -> DataFrame:
    """(segment, place, doc_id, n_words, hits, items, near_items) per indexed document.

    ``segment`` and its ``place`` there tell documents apart, ``hits`` are the places of the document's words inside any matching window.
    """
    if distance > GAP:
        raise ValueError(f"the index keeps documents {GAP} words apart; distance is {distance}")
    owners, terms, windows = phrase_windows(items, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch[name][i].values for name in batch.schema.names if name != "segment"}
                found = _search_segment(row, owners, terms, windows, distance)
                yield pa.record_batch(
                    [pa.repeat(batch["segment"][i], len(found)), pa.array(np.arange(len(found))), *found.columns],
                    ["segment", "place", *found.schema.names])

    return spark.read.schema(INDEX_SCHEMA).parquet(path).mapInArrow(
        run, "segment long, place long, doc_id long, n_words int, hits array<int>, items array<long>, near_items array<long>")


def _search_segment(row: dict[str, pa.Array], owners: np.ndarray, terms: pa.Array,
                    windows: np.ndarray, distance: int) -> pa.RecordBatch:
    starts, positions = row["term_starts"].to_numpy(), row["positions"].to_numpy()
    bounds = row["doc_starts"].to_numpy().astype(np.int64)
    wanted = pc.index_in(row["terms"], value_set=terms)
    here = np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False))
    codes = np.full(len(terms) + 1, -1)
    codes[wanted.drop_null().to_numpy()] = here
    possible = np.flatnonzero(((codes[windows] >= 0) | (windows < 0)).all(axis=1))
    hit = np.zeros(bounds[-1] + 1, bool)
    exact, near = set(), set()
    for k in possible:
        postings = [positions[starts[c]:starts[c + 1]] for c in codes[windows[k][windows[k] >= 0]]]
        found = near_match(postings, distance)
        near.update((x, owners[k]) for x in np.searchsorted(bounds, found, "right").tolist())
        if len(found) and len(found := phrase_match(postings)):
            hit[(found[:, None] + np.arange(len(postings))).ravel()] = True
            exact.update((x, owners[k]) for x in np.searchsorted(bounds, found, "right").tolist())
    places = np.flatnonzero(hit)
    owner = np.searchsorted(bounds, places, "right") - 1
    n = len(bounds) - 1

    def lists(rows: np.ndarray, values: np.ndarray, kind: pa.DataType) -> pa.Array:
        ends = np.searchsorted(rows, np.arange(n + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))

    def pairs(found: set) -> pa.Array:
        table = np.array(sorted(found), np.int64).reshape(-1, 2)
        return lists(table[:, 0] - 1, table[:, 1], pa.int64())

    return pa.record_batch(
        [row["doc_ids"], pa.array(np.diff(bounds) - GAP, pa.int32()),
         lists(owner, places - bounds[owner], pa.int32()), pairs(exact), pairs(near)],
        ["doc_id", "n_words", "hits", "items", "near_items"])


def benchmark_matches(docs: DataFrame, items: DataFrame, size: int = 10,
                      distance: int = 20) -> DataFrame:
    """(doc_id, n_words, hits, items, near_items) per document.

    ``items`` (item_id, text) is the test set. A match is a run of ``size`` of its
    words; ``items`` lists the items with one, ``hits`` the places of the document's
    words inside one, ``near_items`` the items with such a run whose words all stand
    within ``distance`` of its rarest one, in any order. Texts without words, null
    ones too, match nothing. An item without an id has hits, but isn't listed. The
    items go to the tasks in blocks, so their number isn't limited by memory.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/phrase-index-{uuid.uuid4().hex}"
    write_index(docs, path)
    found, block = [], []
    rows = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(NO_ID)), "text").toLocalIterator()
    while not found or block:
        block, size_left = [], BLOCK_BYTES
        while len(block) < BLOCK_ITEMS and size_left > 0 and (row := next(rows, None)):
            block.append(row)
            size_left -= len(row[1] or "")
        if block or not found:
            frame = pd.DataFrame(block, columns=["item_id", "text"])
            found.append(search_index(spark, path, frame, size, distance).checkpoint())
    result = found[0]
    if len(found) > 1:
        merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(x)))).alias(x)
                  for x in ("hits", "items", "near_items")]
        result = reduce(DataFrame.unionByName, found).groupBy("segment", "place").agg(
            F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), *merged)
    result = result.drop("segment", "place")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result.withColumns({x: F.array_remove(x, NO_ID) for x in ("items", "near_items")})
