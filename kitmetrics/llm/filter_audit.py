"""How quality filters interact: what each removes in every order, and what only it removes.

Five filters have 32 subsets. A document becomes a word of 32 bits, one per subset:
set if the document survives all filters of that subset. Counting how often each bit
is set, by part of the corpus and label, tells the survivors of every subset, and
differences between subsets tell what a filter removes at any step of any order, so no
order is run.

Bits are counted with carry-save adders: three words become a word of sums and one of
carries, which count twice, until a group has one word left for each power of two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import byte_ends, recoded, sums, text_steps, words
from kitmetrics.session import checkpoint_dir

#: One letter per filter, in the order of their bits. A document fails
#: A with under 200 words, B if under half of its words are distinct, C if over 2 % of its
#: characters are capitals A-Z, D with any of # $ % & * |, E if an earlier text is the same.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
COPY = 1 << FILTERS.index("E")
LABELS = ("all", "good", "toxic")

#: For each set of failed filters, the word of subsets that a document survives.
SURVIVED = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed)
                     for failed in range(SUBSETS)], np.uint32)


def _failures(texts: pa.StringArray) -> np.ndarray:
    """Failed filters of each text as bits, but for copies, which need all texts."""
    bounds, tokens = words(texts)
    counts = np.diff(bounds)
    coded = tokens.dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), counts)
    used = np.unique(owner * max(1, len(coded.dictionary)) + coded.indices.to_numpy(zero_copy_only=False))
    distinct = np.bincount(used // max(1, len(coded.dictionary)), minlength=len(texts))

    data, ends = byte_ends(texts)

    def among(chosen: np.ndarray) -> np.ndarray:
        return sums(chosen[data], ends)

    codes = np.arange(256)
    characters = among((codes & 0xC0) != 0x80)
    capitals = among((codes >= ord("A")) & (codes <= ord("Z")))
    signs = among(np.isin(codes, list(b"#$%&*|")))
    failed = [counts < 200, 100 * distinct < 50 * counts, 100 * capitals > 2 * characters, signs > 0]
    return sum(x.astype(np.int32) << bit for bit, x in enumerate(failed))


def _checked(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, digest) per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            texts = recoded(batch["text"])
            data, ends = byte_ends(texts)
            data, ends, digest = data.tobytes(), ends.tolist(), xxhash.xxh3_128_digest
            digests = [digest(data[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.record_batch([batch["doc_id"], batch["part"], pa.array(_failures(texts)),
                                   pa.array(digests, pa.binary())], ["doc_id", "part", "failed", "digest"])

    return docs.select(F.col("doc_id").cast("long"), "text", "part").mapInArrow(
        run, "doc_id long, part string, failed int, digest binary")


def bit_counts(values: np.ndarray, groups: np.ndarray, n: int) -> np.ndarray:
    """How often each of 32 bits is set in the ``values`` of each of ``n`` groups.

    ``groups`` has the group of each value, in ascending order.
    """
    found = np.zeros((n, 32), np.int64)
    weight = 1
    while len(values):
        carries = [(values[:0], groups[:0])]
        while len(values):
            size = np.bincount(groups, minlength=n)
            if size.max() == 1:
                break
            # three to a row, and the last row of a group is filled up with zeros
            rows = -(-size // 3)
            place = np.arange(len(values)) + np.repeat(
                3 * (np.cumsum(rows) - rows) - (np.cumsum(size) - size), size)
            triples = np.zeros(3 * rows.sum(), np.uint32)
            triples[place] = values
            a, b, c = triples.reshape(-1, 3).T
            groups = np.repeat(np.arange(n), rows)
            values = a ^ b ^ c
            carries.append(((a & b) | (c & (a ^ b)), groups))
        found[groups] += weight * ((values[:, None] >> np.arange(32, dtype=np.uint32)) & 1).astype(np.int64)
        values, groups = (np.concatenate(x) for x in zip(*carries, strict=True))
        order = np.flatnonzero(values)
        order = order[np.argsort(groups[order], kind="stable")]
        values, groups = values[order], groups[order]
        weight *= 2
    return found


def _survivors(checked: DataFrame) -> DataFrame:
    """(part, all, good, toxic): for each part and label, the survivors of every subset."""
    bits = [f"s{i}" for i in range(SUBSETS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch["part"].dictionary_encode()
            labels = np.stack([np.ones(len(batch), bool), *(
                batch[x].to_numpy(zero_copy_only=False) for x in LABELS[1:])])
            label, row = np.nonzero(labels)
            group = parts.indices.to_numpy()[row] * len(LABELS) + label
            order = np.argsort(group, kind="stable")
            n = len(parts.dictionary) * len(LABELS)
            survived = SURVIVED[batch["failed"].to_numpy()[row]]
            found = bit_counts(survived[order], group[order], n)
            yield pa.record_batch(
                [parts.dictionary.take(pa.array(np.arange(n) // len(LABELS))),
                 pa.array([LABELS[i % len(LABELS)] for i in range(n)], pa.string()),
                 *(pa.array(x) for x in found.T)], ["part", "label", *bits])

    schema = f"part string, label string, {', '.join(f'{x} long' for x in bits)}"
    found = checked.select("part", "failed", *LABELS[1:]).mapInArrow(run, schema).groupBy(
        "part", "label").agg(F.array(*(F.sum(x) for x in bits)).alias("survivors"))
    return found.groupBy("part").agg(
        *(F.max(F.when(F.col("label") == x, F.col("survivors"))).alias(x) for x in LABELS))


def audit_filters(docs: DataFrame, part: Column, labels: DataFrame) -> DataFrame:
    """A row per part, ``filter_order`` and ``step`` with what that step's filter does.

    Filters are the letters of ``FILTERS``, and every order of them is reported. ``kept``
    counts the part's documents after the step, ``removed`` those that go at it, and
    ``redundant`` those that fail the filter but went before. ``unique_fails`` fail this
    filter only. ``good_lost`` and ``toxic_lost`` are the removed ones with quality or
    toxic 1 in ``labels``. ``shapley`` sums what the filter removes over all orders, so
    it shares each removed document out fairly among the filters that it fails.

    A null text counts as empty, and a null part as the empty one. Of equal texts in the
    whole table only the one with the smallest ``doc_id`` passes the filter of copies; a
    row without an id comes last, and repeated rows all pass. Of several labels for one
    document the highest counts. Without documents there are no rows.
    """
    checkpoint_dir(docs.sparkSession)
    checked = _checked(docs.withColumn("part", F.coalesce(part.cast("string"), F.lit("")))).checkpoint()
    firsts = checked.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # joined by both columns, so that many copies of a text are no hot key
    copies = checked.join(
        firsts.withColumnRenamed("digest", "d"),
        (F.col("digest") == F.col("d")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = copies.select(
        "doc_id", "part",
        F.col("failed").bitwiseOR(F.when(F.col("d").isNull(), COPY).otherwise(0)).alias("failed")
    ).join(judged, "doc_id", "left").fillna(False, ["good", "toxic"])
    found = _survivors(marked)

    orders = F.split(F.lit(" ".join(map("".join, permutations(FILTERS)))), " ")
    before = " + ".join(f"if(instr(filter_order, '{x}') < step, {1 << i}, 0)" for i, x in enumerate(FILTERS))
    steps = found.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))).withColumns({
            "bit": F.expr(f"shiftleft(1, instr('{FILTERS}', substring(filter_order, step, 1)) - 1)"),
            "before": F.expr(before)})

    def removed(subset: Column, label: str = "all") -> Column:
        return F.col(label)[subset] - F.col(label)[subset.bitwiseOR(F.col("bit"))]

    # in how many orders exactly the filters of a subset come before a given other one
    times = [factorial(x.bit_count()) * factorial(max(0, len(FILTERS) - 1 - x.bit_count()))
             for x in range(SUBSETS)]
    shapley = F.expr(f"""aggregate(sequence(0, {SUBSETS - 1}), 0L, (total, x) -> total + if(
        x & bit = 0, array({", ".join(map(str, times))})[x] * (`all`[x] - `all`[x | bit]), 0L))""")
    here = removed(F.col("before"))
    return steps.select(
        "part", "filter_order", "step", F.col("all")[F.col("before").bitwiseOR(F.col("bit"))].alias("kept"),
        here.alias("removed"), (removed(F.lit(0)) - here).alias("redundant"),
        removed(F.lit(SUBSETS - 1) - F.col("bit")).alias("unique_fails"),
        removed(F.col("before"), "good").alias("good_lost"),
        removed(F.col("before"), "toxic").alias("toxic_lost"), shapley.alias("shapley"))
