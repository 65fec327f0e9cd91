"""Text handling shared by the corpus operators: word splitting on Arrow batches."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kitmetrics.session import checkpoint_dir

#: Bytes of text that one step works on; a longer text is a step of its own.
STEP_BYTES = 4_000_000

#: Lower-cases A-Z and leaves every other byte, so UTF-8 stays valid.
LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def text_steps(batches: Iterable[pa.RecordBatch], column: str = "text",
               size: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``size`` bytes of text, or a single row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start] - lengths[start]
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def recoded(texts: pa.Array, table: bytes | None = None) -> pa.StringArray:
    """``texts`` with nulls as empty texts and every byte replaced by ``table``."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), ""), pa.array([""])])
    _, offsets, data = texts.buffers()
    data = data.to_pybytes() if data else b""
    data = data.translate(table) if table else data
    return pa.StringArray.from_buffers(len(texts) - 1, offsets, pa.py_buffer(data))


def byte_ends(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (and the last one ends)."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), ends.astype(np.int64)


def words(texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray]:
    """Words between ASCII white space: bounds of each text in the words, and the words."""
    split = pc.ascii_split_whitespace(texts)
    found, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    full = pc.binary_length(found).to_numpy(zero_copy_only=False) > 0
    if not full.all():
        bounds = np.concatenate([[0], np.cumsum(full)])[bounds]
        found = found.filter(pa.array(full))
    return bounds, found


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``starts``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``; zero where they are equal."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), np.float64),
                            np.cumsum(values, axis=0, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read again.

    Unlike a checkpoint, a table brings no constraints along, and in a loop of joins
    these grow until planning takes longer than the work.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
