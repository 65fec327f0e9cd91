"""A hidden Markov language model, trained and scored over whole documents.

The hidden states emit symbols: each frequent word is one, and all other words
share one per last byte. A word then has the probability of its symbol in the
state, times its own share among the symbol's words, counted with one added to
each known word and to all unknown ones together. So the model knows the whole
vocabulary, while its tables keep a fixed size. The share doesn't depend on the
state and comes from a join with the corpus's word counts, for rare words only.

Baum-Welch training starts from a small sample and then passes over all training
texts: tasks return expected counts, which Spark sums. Scores are exact: the
forward recursion runs over the whole text and is scaled at every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, recoded, sums, text_steps, words
from kitmetrics.session import checkpoint_dir

#: A word that makes up this share of all training words is common: its count goes to every task, the
#: others' are joined. So there are at most a million common words, however large the corpus.
COMMON_SHARE = 1e-6
#: Words with a symbol of their own. Then follow the end of a text and one symbol per last byte.
SYMBOL_WORDS = 4096
END = SYMBOL_WORDS
SYMBOLS = SYMBOL_WORDS + 1 + 256
STATES = 8
#: Texts whose first training rounds give the passes over the corpus a start.
SAMPLE_TEXTS = 1000
#: Training cuts long texts into sequences of this many symbols.
SEQUENCE = 256


class Model(NamedTuple):
    """Probabilities of the first state, of the next state by state, and of symbols by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


def from_counts(start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> Model:
    """The model of the given expected counts; a little is added so that nothing is impossible."""
    start, move, emit = start + 1e-3, move + 1e-3, emit + 1e-3
    return Model(start / start.sum(), move / move.sum(1, keepdims=True),
                 emit / emit.sum(0, keepdims=True))


def log_likelihood(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 probability of each sequence of symbols, by the scaled forward recursion."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    total = np.zeros(len(order))
    state = np.repeat(model.start[None], len(order), 0)
    for t in range(lengths[0] if len(order) else 0):
        running = np.searchsorted(-lengths, -t)
        state = state[:running] @ model.move if t else state[:running]
        state = state * model.emit[symbols[starts[:running] + t]]
        scale = state.sum(1)
        state /= scale[:, None]
        total[:running] += np.log10(scale)
    return total[np.argsort(order)]


def expected_counts(model: Model, symbols: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Expected counts of first states, moves and emissions, by forward and backward recursion."""
    lengths = np.diff(bounds)
    pieces = -(-lengths // SEQUENCE)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(bounds[:-1], pieces) + within * SEQUENCE
    lengths = np.minimum(np.repeat(bounds[1:], pieces) - starts, SEQUENCE)
    counts = [np.zeros_like(x) for x in model]
    for block in np.array_split(np.argsort(-lengths, kind="stable"), len(lengths) // 2000 + 1):
        begin, size = starts[block], lengths[block]
        running = [np.searchsorted(-size, -t) for t in range(size[0] if len(size) else 0)]
        forward, scales = [], []
        for t, n in enumerate(running):
            state = (forward[-1][:n] @ model.move if t else np.repeat(model.start[None], n, 0))
            state = state * model.emit[symbols[begin[:n] + t]]
            scales.append(state.sum(1, keepdims=True))
            forward.append(state / scales[-1])
        after = np.ones((0, len(model.start)))
        for t in range(len(running) - 1, -1, -1):
            n = running[t]
            after = np.concatenate([after, np.ones((n - len(after), after.shape[1]))])
            here = symbols[begin[:n] + t]
            share = forward[t] * after
            for k in range(share.shape[1]):
                counts[2][:, k] += np.bincount(here, share[:, k], SYMBOLS)
            if t:
                onward = model.emit[here] * after / scales[t]
                counts[1] += model.move * (forward[t - 1][:n].T @ onward)
                after = onward @ model.move.T
            else:
                counts[0] += share.sum(0)
    return counts


def _sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data = pc.cast(batch["symbols"], pa.binary())
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(data).to_numpy(zero_copy_only=False))])
    return np.frombuffer(b"".join(data.to_pylist()), np.uint16), ends // 2


def train(encoded: DataFrame, rounds: int = 2, sample_rounds: int = 15) -> Model:
    """Baum-Welch over all ``symbols`` of ``encoded``, started on a sample of its texts."""
    # About twice the sample is sorted, not every text.
    part = 2 * SAMPLE_TEXTS / max(1, encoded.count())
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sample = encoded.where(drawn <= part * (1 << 40)).select("doc_id", "symbols").orderBy(
        drawn, "doc_id").limit(SAMPLE_TEXTS).toArrow().combine_chunks().to_batches()
    random = np.random.default_rng(0)
    symbols, bounds = _sequences(sample[0]) if sample else (np.zeros(0, np.uint16), np.zeros(1, int))
    frequency = np.bincount(symbols, minlength=SYMBOLS)[:, None] + 0.1
    model = from_counts(np.ones(STATES), np.eye(STATES) * 20 + 1,
                        frequency * random.uniform(0.5, 1.5, (SYMBOLS, STATES)))
    for _ in range(sample_rounds):
        model = from_counts(*expected_counts(model, symbols, bounds))
    sizes = np.cumsum([x.size for x in model])[:-1]
    for _ in range(rounds):
        def run(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(x.size for x in model))
            for batch in batches:
                total += np.concatenate([x.ravel() for x in expected_counts(model, *_sequences(batch))])
            cells = np.flatnonzero(total)
            yield pa.record_batch([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

        cells = encoded.select("symbols").mapInArrow(run, "cell long, n double").groupBy("cell").agg(
            F.sum("n").alias("n")).toPandas()
        total = np.zeros(sum(x.size for x in model))
        total[cells["cell"]] = cells["n"]
        model = from_counts(*(x.reshape(y.shape) for x, y in zip(
            np.split(total, sizes), model, strict=True)))
    return model


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """(word, count) per word of any text: how often the training texts use it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            bounds, tokens = words(recoded(batch["text"], LOWER))
            coded = tokens.dictionary_encode()
            codes, size = coded.indices.to_numpy(), len(coded.dictionary)
            learnt = np.repeat(batch["training"].to_numpy(zero_copy_only=False), np.diff(bounds))
            yield pa.record_batch(
                [coded.dictionary, pa.array(np.bincount(codes[learnt], minlength=size))], ["word", "count"])

    return docs.select("text", training.alias("training")).mapInArrow(
        run, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) per document.

    Words are what lies between ASCII white space, with A-Z in lower case, and each
    text has an end as its last token, so an empty or null text has one token. The
    model learns where ``training`` is true. ``base_score`` is the log10 probability
    by single word counts with one added, ``score`` that of the hidden Markov model.
    Without any training text all counts are zero and both scores still finite.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = word_counts(docs, F.col("training")).checkpoint()
    texts = docs.where("training").count()
    known = counts.where("count > 0")
    uses = known.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    common = known.where(F.col("count") >= COMMON_SHARE * uses).toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]).combine_chunks()
    size = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    n_train, floor = size[0] + texts, size[0] + texts + size[1] + (texts > 0) + 1
    vocabulary = common["word"].combine_chunks().cast(pa.string())
    common_counts = common["count"].to_numpy()
    own_symbol = vocabulary.slice(0, SYMBOL_WORDS)

    last_byte = F.conv(F.substring(F.hex("word"), -2, 2), 16, 10).cast("int")
    rare = known.join(F.broadcast(spark.createDataFrame(
        [(w,) for w in own_symbol.to_pylist()], "word string")), "word", "left_anti")
    shared = np.ones(256)
    for byte, total in rare.groupBy(last_byte).agg(F.sum(F.col("count") + 1)).collect():
        shared[byte] += total

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            bounds, tokens = words(recoded(batch["text"], LOWER))
            coded = tokens.dictionary_encode()
            codes, distinct = coded.indices.to_numpy(), coded.dictionary
            place = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy()
            last = np.array([w.encode()[-1] for w in distinct.to_pylist()], np.int64)
            symbol = np.where((place >= 0) & (place < SYMBOL_WORDS), place, END + 1 + last)
            count = np.where(place >= 0, np.append(common_counts, 0)[place], 0)
            base = np.where(place >= 0, np.log10((count + 1) / floor), 0.0)
            share = np.where(place >= SYMBOL_WORDS, np.log10((count + 1) / shared[last]), 0.0)
            ends = np.insert(symbol[codes], bounds[1:], END).astype(np.uint16)
            cuts = (bounds + np.arange(len(bounds))) * 2
            data = ends.tobytes()
            far = place[codes] < 0
            owner = np.repeat(np.arange(len(batch)), np.diff(bounds))[far]
            yield pa.record_batch(
                [batch["doc_id"], batch["training"], pa.array(np.diff(bounds) + 1),
                 pa.array(sums((count > 0)[codes], bounds).astype(np.int64)),
                 pa.array(sums(base[codes], bounds)), pa.array(sums(share[codes], bounds)),
                 pa.array([data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
                 pa.ListArray.from_arrays(
                     pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32()),
                     tokens.filter(pa.array(far)))],
                ["doc_id", "training", "n_tokens", "n_known", "base", "share", "symbols", "rare"])

    encoded = docs.mapInArrow(
        encode, "doc_id long, training boolean, n_tokens long, n_known long, base double, "
                "share double, symbols binary, rare array<string>",
    ).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    model = train(encoded.where("training"))

    count = F.coalesce("count", F.lit(0)) + 1
    byte_totals = F.array(*[F.lit(float(x)) for x in shared])
    rare_words = encoded.select("row", F.explode("rare").alias("word")).groupBy(
        "row", "word").agg(F.count("*").alias("n"))
    joined = rare_words.join(counts.select("word", "count"), "word", "left").groupBy("row").agg(
        F.sum(F.col("n") * (count > 1).cast("long")).alias("rare_known"),
        F.sum(F.col("n") * F.log10(count / float(floor))).alias("rare_base"),
        F.sum(F.col("n") * F.log10(count / F.get(byte_totals, last_byte))).alias("rare_share"))

    def forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = log_likelihood(model, *_sequences(batch))
            yield batch.drop_columns(["symbols"]).append_column("hidden", pa.array(found))

    scored = encoded.drop("rare").select(
        "row", "doc_id", "training", "n_tokens", "n_known", "base", "share", "symbols",
    ).mapInArrow(forward, "row long, doc_id long, training boolean, n_tokens long, n_known long, "
                          "base double, share double, hidden double")
    end = float(np.log10((texts + 1) / floor))

    def rest(name: str) -> Column:
        return F.coalesce(name, F.lit(0))

    return scored.join(joined, "row", "left").select(
        "doc_id", "training", "n_tokens",
        (F.col("n_known") + rest("rare_known") + int(texts > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("base") + rest("rare_base") + end).alias("base_score"),
        (F.col("hidden") + F.col("share") + rest("rare_share")).alias("score"))
