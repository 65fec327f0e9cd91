"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits, in two segments of 32. If two fingerprints differ in
at most ``r`` bits, one of their segments differs in at most ``r // 2``. So a
table holds every fingerprint under both of its segments, each fingerprint
looks up the small Hamming ball around its own segments there, and the whole
distance of what it meets is checked within the join. No link is missed, and
links join fingerprints, not documents: copies share one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, byte_ends, recoded, text_steps, words
from kitmetrics.operators.components import connected_components
from kitmetrics.session import checkpoint_dir

SEED = 42
SEGMENT_BITS = 32


def _shingle_hashes(tokens: pa.StringArray, shingle_words: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` tokens, space-joined."""
    n = max(0, len(tokens) - shingle_words + 1)
    if not n:
        return np.zeros(0, np.uint64)
    runs = pc.binary_join_element_wise(
        *[tokens.slice(i, n) for i in range(shingle_words)], " ")
    data, bounds = byte_ends(runs)
    data, bounds, digest = data.tobytes(), bounds.tolist(), xxhash.xxh64_intdigest
    return np.fromiter((digest(data[a:b], SEED) for a, b in pairwise(bounds)), np.uint64, n)


def _majority_bits(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A fingerprint for each range of hashes: the bits set in over half of them."""
    bits = np.unpackbits(np.append(hashes, np.uint64(0)).astype(">u8").view(np.uint8)
                         .reshape(-1, 8), axis=1)
    counts = np.add.reduceat(bits, np.stack([starts, stops], 1).ravel(), axis=0,
                             dtype=np.int32)[::2]
    return np.packbits(2 * counts > (stops - starts)[:, None], axis=1).view(">u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) per document: the SimHash of its word shingles, as a long.

    Words are what lies between ASCII white space, with A-Z in lower case. A text
    of fewer words is one shingle; one without words has the fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            bounds, tokens = words(recoded(batch["text"], LOWER))
            starts, counts = bounds[:-1], np.diff(bounds)
            found = np.zeros(len(starts), np.uint64)
            full = counts >= shingle_words
            if full.any():
                found[full] = _majority_bits(_shingle_hashes(tokens, shingle_words), starts[full],
                                             bounds[1:][full] - shingle_words + 1)
            for i in np.flatnonzero((counts > 0) & ~full):
                whole = " ".join(tokens.slice(starts[i], counts[i]).to_pylist())
                found[i] = xxhash.xxh64_intdigest(whole.encode(), SEED)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()),
                                   pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, fingerprint long")


def _ball(radius: int) -> list[int]:
    """The bit patterns of a segment with at most ``radius`` bits set."""
    return [sum(1 << bit for bit in bits) for n in range(radius + 1)
            for bits in combinations(range(SEGMENT_BITS), n)]


def near_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) per pair of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one distinct fingerprint a row. Of two segments that differ,
    only the one with the highest differing bit looks the other up, which halves
    the lookups and meets each pair once.
    """
    low = (1 << SEGMENT_BITS) - 1
    segments = F.posexplode(F.array(
        F.shiftrightunsigned("fingerprint", SEGMENT_BITS), F.col("fingerprint").bitwiseAND(low)))
    table = prints.select("fingerprint", segments.alias("part", "segment"))
    ball = [F.struct(F.lit(x).cast("long").alias("flip"),
                     F.lit(1 << x.bit_length() >> 1).cast("long").alias("top"))
            for x in _ball(max_bits // 2)]
    lookups = (
        table.select("*", F.explode(F.array(*ball)).alias("x"))
        .where(F.col("segment").bitwiseAND(F.col("x.top")) == F.col("x.top"))
        .select(F.col("fingerprint").alias("a"), "part",
                F.col("segment").bitwiseXOR(F.col("x.flip")).alias("segment"),
                (F.col("x.flip") == 0).alias("same"))
    )
    differing = F.col("a").bitwiseXOR(F.col("b"))
    first_segment = F.bit_count(F.shiftrightunsigned(differing, SEGMENT_BITS))
    near = (
        (F.bit_count(differing) <= max_bits)
        & (~F.col("same") | (F.col("a") < F.col("b")))
        & ((F.col("l.part") == 0) | (first_segment > max_bits // 2))
    )
    return lookups.alias("l").join(
        table.withColumnRenamed("fingerprint", "b").alias("t"),
        (F.col("l.part") == F.col("t.part")) & (F.col("l.segment") == F.col("t.segment")) & near,
    ).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach. A document
    without a link is its own group, and all texts without words form one.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    linked = connected_components(near_fingerprints(first.select("fingerprint"), max_bits), "a", "b")
    linked = linked.withColumnRenamed("node", "fingerprint").join(first, "fingerprint").checkpoint()
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest")).checkpoint()
    linked = linked.join(smallest, "component").select("fingerprint", "smallest")
    groups = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first_id").alias("component_id")).checkpoint()
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
