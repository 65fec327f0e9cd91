"""Phrases whose words belong together, from counts of the longest windows only.

Each word begins a window of itself and the words that follow it within its piece of
text, padded where the piece ends. Only these longest windows are counted. A phrase is
the beginning of a window, so the counts of the windows that begin with it add up to its
own, and no text is cut into phrases of every length.

Most windows are rare, and a phrase is no more frequent than any shorter run of words in
it. So first passes count pairs of neighbours, then runs of three and of four words, by
hash, and windows are padded from where a run is too rare to be in any result. The table
of hashes has a fixed size. On a corpus that fills it, rare runs pass too, which costs
time but changes no result. Nearly all runs are rare, so their counts go through the
shuffle packed: a few thousand runs of a block of the table are one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, recoded, stored, text_steps

#: Words end at these characters, and pieces at all but the first two.
ENDS = list(b" \t.,;:!?\n\v\f\r")
MOST_WORDS = 4
#: Entries in the table of run hashes: a bit each, 32 MB.
RUN_SLOTS = 1 << 28
#: Entries of the table that are counted together.
BLOCK = 1 << 15
#: Tasks that add up the counts; each holds its share of the blocks.
BLOCK_TASKS = 32
#: Runs that a task gathers before it packs them.
HELD_RUNS = 1 << 22
#: Bytes of text whose windows a task holds at once: arrays over its words take up to forty times as much.
WINDOW_BYTES = 1_000_000

#: Base of the hash of words, and the value of each byte in it.
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.array([xxhash.xxh3_64_intdigest(bytes([x])) for x in range(256)], np.uint64)

WINDOW = [f"w{i}" for i in range(1, MOST_WORDS + 1)]


class Words(NamedTuple):
    """The words of some texts: where each begins and ends, its row, and how many its piece still has."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    row: np.ndarray
    left: np.ndarray


def _words(batch: pa.RecordBatch) -> Words:
    texts = recoded(batch["text"], LOWER)
    # every text gets an end of its own, so that no word or piece runs into the next text
    texts = pc.binary_join_element_wise(texts, "", "\n")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[:len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[:bounds[-1]]
    ends = np.isin(np.arange(256), ENDS)[data]
    first = np.flatnonzero(~ends & np.concatenate([[True], ends[:-1]])[:len(ends)])
    last = np.flatnonzero(ends & np.concatenate([[False], ~ends[:-1]])[:len(ends)])
    breaks = np.cumsum(ends & (data != ord(" ")) & (data != ord("\t")), dtype=np.int32)
    piece = breaks[first] if len(first) else np.zeros(0, np.int32)
    row = np.searchsorted(bounds, first, side="right") - 1
    stop = np.searchsorted(piece, piece, side="right")
    return Words(data, first, last, row, stop - np.arange(len(first)))


def _coded(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, and the code of each word."""
    # an array of words and what lies between them, of which only the words are taken
    places = np.stack([words.first, words.last], 1).ravel()
    found = pa.StringArray.from_buffers(len(places), pa.py_buffer(
        np.append(places, len(words.data)).astype(np.int32)), pa.py_buffer(words.data))
    coded = found.take(pa.array(np.arange(0, len(places), 2))).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _hashes(batch: pa.RecordBatch, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, and one of the language of its text.

    A word's hash is a polynomial over its bytes: the difference of two running sums,
    divided by the power of the base at which the word begins.
    """
    base, inverse = (np.full(len(words.data), x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[words.data] * np.cumprod(base)))
    hashes = (sums[words.last] - sums[words.first]) * np.cumprod(inverse)[words.first]
    langs = batch["lang"].dictionary_encode()
    names = np.array([xxhash.xxh3_64_intdigest(x.encode()) for x in langs.dictionary.to_pylist()], np.uint64)
    return hashes, names[langs.indices.to_numpy()][words.row]


def _run_slots(words: np.ndarray, lang: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The slot of each run of ``size`` words from ``starts`` on, in its language."""
    mixed = lang[starts]
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[starts + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(RUN_SLOTS)).astype(np.uint32)


def _longer(runs: np.ndarray, left: np.ndarray, size: int) -> np.ndarray:
    """Whether a run of ``size`` words begins at each word whose two shorter runs are in ``runs``."""
    return runs & np.append(runs[1:], False) & (left >= size)


def _frequent_runs(words: np.ndarray, lang: np.ndarray, left: np.ndarray, frequent: np.ndarray,
                   most: int) -> list[np.ndarray]:
    """For one to ``most`` words, whether the run from each word on may be frequent."""
    found = [np.ones(len(words), bool)]
    for size in range(2, most + 1):
        runs = _longer(found[-1], left, size)
        starts = np.flatnonzero(runs)
        slots = _run_slots(words, lang, starts, size)
        runs[starts] = (frequent.reshape(-1)[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
        found.append(runs)
    return found


def packed_counts(slots: np.ndarray, min_count: int) -> pa.RecordBatch:
    """How often each slot occurs, at most ``min_count``: a row per block of slots.

    Places in a block are kept as the gaps between them, low and high bytes apart. Most high
    bytes are zero and most counts one, so both compress to almost nothing.
    """
    slots, counts = np.unique(slots, return_counts=True)
    blocks = slots // BLOCK
    first = np.flatnonzero(np.diff(blocks.astype(np.int64), prepend=-1))
    gaps = np.diff(slots, prepend=np.uint32(0))
    gaps[first] = slots[first] % BLOCK
    bounds = np.append(first, len(slots))

    def binary(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(first), [
            None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])

    return pa.record_batch(
        [pa.array(blocks[first].astype(np.int32)), binary((gaps & 255).astype(np.uint8)),
         binary((gaps >> 8).astype(np.uint8)), binary(np.minimum(counts, min_count).astype(np.int32))],
        ["block", "low", "high", "counts"])


def frequent_blocks(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """A bit per slot of each block: whether its packed counts add up to ``min_count``."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, low, high, counts in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            gaps = np.frombuffer(low, np.uint8) + (np.frombuffer(high, np.uint8).astype(np.int64) << 8)
            total = totals.setdefault(block, np.zeros(BLOCK, np.int32))
            places = np.cumsum(gaps)
            total[places] = np.minimum(total[places] + np.frombuffer(counts, np.int32), min_count)
    for block, total in totals.items():
        frequent = total >= min_count
        if frequent.any():
            yield pa.record_batch([pa.array([block], pa.int32()), pa.array(
                [np.packbits(frequent, bitorder="little").tobytes()], pa.binary())], ["block", "bits"])


def _frequent_slots(docs: DataFrame, min_count: int) -> np.ndarray:
    """A bit per slot: whether its runs occur ``min_count`` times together."""
    table = np.zeros((RUN_SLOTS // BLOCK, BLOCK // 8), np.uint8)
    for size in range(2, MOST_WORDS + 1):
        shared = docs.sparkSession.sparkContext.broadcast(table)

        def run(batches: Iterator[pa.RecordBatch], size=size, shared=shared) -> Iterator[pa.RecordBatch]:
            held: list[np.ndarray] = []
            for batch in text_steps(batches, size=WINDOW_BYTES):
                words = _words(batch)
                if not len(words.row):
                    continue
                hashes, lang = _hashes(batch, words)
                shorter = _frequent_runs(hashes, lang, words.left, shared.value, size - 1)[-1]
                starts = np.flatnonzero(_longer(shorter, words.left, size))
                held.append(_run_slots(hashes, lang, starts, size))
                if sum(map(len, held)) >= HELD_RUNS:
                    yield packed_counts(np.concatenate(held), min_count)
                    held = []
            if held:
                yield packed_counts(np.concatenate(held), min_count)

        counts = docs.mapInArrow(run, "block int, low binary, high binary, counts binary")
        blocks = counts.repartition(BLOCK_TASKS, "block").mapInArrow(
            lambda batches: frequent_blocks(batches, min_count), "block int, bits binary")
        for block, bits in blocks.collect():
            table[block] |= np.frombuffer(bits, np.uint8)
    return table


def counted_windows(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Distinct windows of each step of text, and how often they occur there."""
    for batch in text_steps(batches, size=WINDOW_BYTES):
        words = _words(batch)
        if not len(words.row):
            continue
        known, codes = _coded(words)
        langs = batch["lang"].dictionary_encode()
        runs = _frequent_runs(*_hashes(batch, words), words.left, frequent, MOST_WORDS)
        columns = [langs.indices.to_numpy()[words.row].astype(np.int64), *(
            np.where(found, np.append(codes[i:], np.zeros(i, np.int64)), -1) for i, found in enumerate(runs))]
        order = np.lexsort(columns[::-1])
        columns = [x[order] for x in columns]
        new = np.concatenate([[True], np.any([np.diff(x) != 0 for x in columns], axis=0)])
        first = np.flatnonzero(new)
        picked = [pa.array(x[first], mask=x[first] < 0) for x in columns]
        yield pa.record_batch(
            [langs.dictionary.take(picked[0]), *(known.take(x) for x in picked[1:]),
             pa.array(np.diff(np.append(first, len(order))))], ["lang", *WINDOW, "n"])


def _windows(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(lang, w1, w2, ..., n): each window and how often it occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    return docs.mapInArrow(
        lambda batches: counted_windows(batches, shared.value),
        f"lang string, {', '.join(f'{x} string' for x in WINDOW)}, n long"
    ).groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))


def _phrase_counts(windows: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, size, f) per frequent phrase; the phrase of size 0 counts all words."""
    begins = F.expr("explode(transform(sequence(0, size(words)), k -> slice(words, 1, k)))")
    return windows.select("lang", "n", F.array_compact(F.array(*WINDOW)).alias("words")).select(
        "lang", "n", begins.alias("phrase")).groupBy("lang", "phrase").agg(F.sum("n").alias("f")).select(
        "lang", "phrase", F.size("phrase").alias("size"), "f").where(
        (F.col("size") == 0) | (F.col("f") >= min_count))


def find_collocations(docs: DataFrame, min_count: int = 30, most: int = 2000,
                      inside_percent: int = 80) -> DataFrame:
    """The ``most`` best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Words are cut at spaces and tabs, pieces of text at ``. , ; : ! ?`` and line ends, with
    A-Z in lower case. Candidates are phrases of two to four words within a piece that
    occur at least ``min_count`` times, overlaps included. Cutting one in two gives ``l`` and
    ``r``, the frequencies of its parts, and the score ``2000000 * a / (l + r)``, rounded
    down, where ``a`` is its own. The cut with the lowest score counts, the first of several.
    A phrase goes if a longer candidate around it is nearly as frequent, at least
    ``inside_percent`` of ``a``. ``n`` counts all words of the language. Ties go to the more
    frequent phrase, then by its bytes.

    Null texts have no words and a null ``lang`` is ``und``. Repeated rows count each time.
    """
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    counts = stored(_phrase_counts(_windows(texts, _frequent_slots(texts, min_count)), min_count))
    phrases = counts.where("size > 0").select("lang", "phrase", "size", "f")
    found = phrases.where("size > 1")

    parts = F.expr("""explode(flatten(transform(sequence(1, size - 1), k -> array(
        struct(k, true as first, slice(phrase, 1, k) as part),
        struct(k, false as first, slice(phrase, k + 1, size - k) as part)))))""")
    known = phrases.select("lang", F.col("phrase").alias("part"), F.col("f").alias("part_f"))
    cuts = found.select("lang", "phrase", "f", parts.alias("cut")).select(
        "lang", "phrase", "f", "cut.*").join(known, ["lang", "part"]).groupBy("lang", "phrase", "f", "k").agg(
        F.max(F.when(F.col("first"), F.col("part_f"))).alias("l"),
        F.max(F.when(~F.col("first"), F.col("part_f"))).alias("r"))
    score = F.expr("cast(2000000 * cast(f as decimal(20, 0)) div (l + r) as long)")
    scored = cuts.groupBy("lang", "phrase", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("""explode(flatten(transform(sequence(2, size - 1), n ->
        transform(sequence(1, size - n + 1), i -> slice(phrase, i, n)))))""")
    around = found.where("size > 2").select("lang", inner.alias("phrase"), "f").groupBy(
        "lang", "phrase").agg(F.max("f").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("f")))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.select("lang", F.array_join("phrase", " ").alias("phrase"), F.col("f").alias("a"),
                         "cut.l", "cut.r", "cut.score").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
