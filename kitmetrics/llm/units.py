"""Lines as units that are compared by digest and cut out by offset.

A unit's digest is of its words in lower case, so white space and case don't
tell units apart. Offsets count characters of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, recoded, text_steps, words

LINES = re.compile(r"[^\n]+")

UNIT_SCHEMA = ("doc_id long, text_key long, site string, start int, stop int, digest binary, "
               "first boolean, sample long")


def text_samples(texts: pa.Array) -> np.ndarray:
    """The lowest hash of three words in a row of each text; near copies mostly share it."""
    bounds, found = words(recoded(texts, LOWER))
    coded = found.dictionary_encode()
    known = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in coded.dictionary.to_pylist()], np.uint64)
    hashes = np.concatenate([known[coded.indices.to_numpy()], np.zeros(2, np.uint64)])
    runs = hashes[:-2]
    for later in (hashes[1:-1], hashes[2:]):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + later
        runs = runs ^ (runs >> np.uint64(29))
    lowest = np.zeros(len(texts), np.int64)
    # The last two runs of a text reach into the next one, so only shorter texts keep theirs.
    for row, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        if stop > start:
            lowest[row] = runs[start:max(start + 1, stop - 2)].min().astype(np.int64)
    return lowest


def text_units(docs: DataFrame, site: Column, samples: bool = False) -> DataFrame:
    """A row per line that has words: its text, place and digest.

    A text is known by its ``doc_id`` and ``text_key``. ``site`` is handed on with each
    line (empty if null), ``first`` marks a digest's first line within its text, and
    ``sample`` is the text's sample, or zero unless ``samples`` are wanted.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in text_steps(batches):
            rows: list[int] = []
            columns: tuple[list, ...] = ([], [], [], [])
            starts, stops, digests, firsts = columns
            for row, text in enumerate(batch["text"].to_pylist()):
                met = set()
                for unit in LINES.finditer(text or ""):
                    found = unit[0].lower().split()
                    if not found:
                        continue
                    key = digest(" ".join(found).encode())
                    rows.append(row)
                    starts.append(unit.start())
                    stops.append(unit.end())
                    digests.append(key)
                    firsts.append(key not in met)
                    met.add(key)
            sample = text_samples(batch["text"]) if samples else np.zeros(len(batch), np.int64)
            owners = batch.select(["doc_id", "text_key", "site"]).take(pa.array(rows, pa.int32()))
            yield pa.record_batch(
                [*owners.columns, pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                 pa.array(digests, pa.binary()), pa.array(firsts, pa.bool_()),
                 pa.array(sample[np.array(rows, np.int64)])],
                ["doc_id", "text_key", "site", "start", "stop", "digest", "first", "sample"])

    return docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"),
        F.coalesce(site.cast("string"), F.lit("")).alias("site")).mapInArrow(run, UNIT_SCHEMA)


def cut(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``, a sorted flat array of starts and stops.

    A line that loses all its text goes with its line break. Null spans change nothing.
    """
    @F.pandas_udf("string")
    def run(texts: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for value, places in zip(texts, removed, strict=True):
            if value is None or places is None or len(places) == 0:
                out.append(value)
                continue
            parts, at = [], 0
            for start, stop in zip(places[::2], places[1::2], strict=True):
                parts.append(value[at:start])
                whole_line = (start == 0 or value[start - 1] == "\n") and value[stop:stop + 1] == "\n"
                at = stop + whole_line
            out.append("".join([*parts, value[at:]]))
        return pd.Series(out, dtype=object)

    return run(text, spans)
