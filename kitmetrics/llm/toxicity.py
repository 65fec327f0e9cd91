"""Toxicity scores from a small recurrent network with attention.

A text is read in overlapping windows of words. A word enters as an embedding of
its own, if the labelled texts use it often enough, and as the mean of its letter
pairs' embeddings, so unknown words count too. Gated recurrent units read a window
in both directions, attention weighs their states, and a logistic unit scores the
window. A text is as toxic as its worst window: no part of it is left out.

Labels belong to whole texts. Training first gives every window its text's label
and then goes on with the worst window of each text only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import LOWER, byte_ends, ranges, recoded, text_steps, words

WINDOW, STRIDE = 32, 16
WORD_SIZE, PAIR_SIZE, HIDDEN = 8, 8, 8
PAIRS = 4096
#: Fewest steps of either part of the training.
MIN_EARLY, MIN_LATE = 60, 3
#: Everything but letters and what isn't ASCII separates words.
WORDS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in LOWER)


class Network(NamedTuple):
    """Weights; the first axis of the recurrent ones is the reading direction."""

    word: np.ndarray
    pair: np.ndarray
    enter: np.ndarray
    bias: np.ndarray
    recur: np.ndarray
    attend: np.ndarray
    out: np.ndarray


def _start(vocabulary: int) -> list[np.ndarray]:
    random = np.random.default_rng(0)

    def normal(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    return [np.zeros((vocabulary + 1, WORD_SIZE), np.float32), normal(PAIRS, PAIR_SIZE) * 0.3,
            normal(2, WORD_SIZE + PAIR_SIZE, 3 * HIDDEN), np.zeros((2, 3 * HIDDEN), np.float32),
            normal(2, HIDDEN, 3 * HIDDEN), normal(2 * HIDDEN) * 0.1,
            np.append(normal(2 * HIDDEN), np.float32(-2))]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def forward(net: Network, entered: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, dict]:
    """Logit of each window, and what the backward pass needs.

    ``entered`` is (direction, step, window, 3 * HIDDEN), ``mask`` (step, window).
    """
    steps, n = mask.shape
    states = np.zeros((steps, n, 2 * HIDDEN), np.float32)
    kept = {}
    for d in (0, 1):
        state = np.zeros((n, HIDDEN), np.float32)
        for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
            x, u = entered[d, t], net.recur[d]
            gates = _sigmoid(x[:, :2 * HIDDEN] + state @ u[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN] * mask[t, :, None], gates[:, HIDDEN:]
            fresh = np.tanh(x[:, 2 * HIDDEN:] + (reset * state) @ u[:, 2 * HIDDEN:])
            kept[d, t] = state, update, reset, fresh
            state = state + update * (fresh - state)
            states[t, :, d * HIDDEN:(d + 1) * HIDDEN] = state
    weight = np.exp(np.clip(states @ net.attend, -20, 20)) * mask
    weight /= np.maximum(weight.sum(0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(0)
    return pooled @ net.out[:-1] + net.out[-1], dict(
        kept=kept, states=states, weight=weight, pooled=pooled, mask=mask)


def backward(net: Network, memory: dict, slope: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Gradients of ``entered`` and of recur, attend and out, for the logits' ``slope``."""
    states, weight, pooled, mask = (memory[x] for x in ("states", "weight", "pooled", "mask"))
    out = np.append(slope @ pooled, slope.sum()).astype(np.float32)
    onto_pooled = slope[:, None] * net.out[:-1]
    onto_score = weight * ((states - pooled) * onto_pooled).sum(2)
    attend = onto_score.ravel() @ states.reshape(-1, 2 * HIDDEN)
    onto_states = weight[:, :, None] * onto_pooled + onto_score[:, :, None] * net.attend
    steps, n = mask.shape
    entered = np.zeros((2, steps, n, 3 * HIDDEN), np.float32)
    recur = np.zeros_like(net.recur)
    for d in (0, 1):
        u, later = net.recur[d], np.zeros((n, HIDDEN), np.float32)
        for t in range(steps - 1, -1, -1) if d == 0 else range(steps):
            state, update, reset, fresh = memory["kept"][d, t]
            later = later + onto_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
            on_fresh = later * update * (1 - fresh ** 2)
            back = on_fresh @ u[:, 2 * HIDDEN:].T
            on_update = later * (fresh - state) * update * (1 - update)
            gates = np.concatenate([on_update, back * state * reset * (1 - reset)], 1)
            entered[d, t] = np.concatenate([gates, on_fresh], 1)
            recur[d, :, :2 * HIDDEN] += state.T @ gates
            recur[d, :, 2 * HIDDEN:] += (reset * state).T @ on_fresh
            later = later * (1 - update) + back * reset + gates @ u[:, :2 * HIDDEN].T
    return entered, [recur, attend, out]


class Batch(NamedTuple):
    """Distinct words of some texts, and the windows that they stand in."""

    word: np.ndarray
    pairs: np.ndarray
    pair_starts: np.ndarray
    places: np.ndarray
    owner: np.ndarray


def windows(texts: pa.Array, vocabulary: pa.Array) -> Batch:
    """All windows of ``texts``: rows of word numbers in ``places`` (-1 after the end)."""
    bounds, tokens = words(recoded(texts, WORDS))
    coded = tokens.dictionary_encode()
    codes = np.append(coded.indices.to_numpy(), -1)
    known = pc.fill_null(pc.index_in(coded.dictionary, value_set=vocabulary), -1).to_numpy()
    data, starts = byte_ends(pc.binary_join_element_wise(coded.dictionary, " ", ""))
    following = np.append(data[1:], 32).astype(np.int64)
    pairs = (data.astype(np.int64) * 31 + following * 131) % PAIRS
    lengths = np.diff(bounds)
    counts = np.maximum(1, -(-(lengths - WINDOW) // STRIDE) + 1)
    owner = np.repeat(np.arange(len(lengths)), counts)
    first = ranges(np.zeros(len(counts), np.int64), counts) * STRIDE + bounds[owner]
    places = first[:, None] + np.arange(WINDOW)
    places = codes[np.where(places < bounds[owner + 1][:, None], places, -1)]
    return Batch(known, pairs, starts, places, owner)


def _enter(net: Network, batch: Batch) -> tuple[np.ndarray, np.ndarray]:
    """Input of each distinct word, and what it gives to the gates in either direction."""
    if not len(batch.word):
        return np.zeros((0, WORD_SIZE + PAIR_SIZE), np.float32), np.zeros((2, 1, 3 * HIDDEN), np.float32)
    pairs = np.add.reduceat(net.pair[batch.pairs], batch.pair_starts[:-1], axis=0)
    pairs /= np.diff(batch.pair_starts)[:, None]
    inputs = np.concatenate([net.word[batch.word], pairs], 1)
    return inputs, inputs @ net.enter + net.bias[:, None]


def window_logits(net: Network, batch: Batch, size: int = 4096) -> np.ndarray:
    """The logit of each window."""
    gates, found = _enter(net, batch)[1], []
    for at in range(0, len(batch.places), size):
        places = batch.places[at:at + size].T
        found.append(forward(net, gates[:, places], (places >= 0).astype(np.float32))[0])
    return np.concatenate(found) if found else np.zeros(0, np.float32)


def train(texts: pa.Array, toxic: np.ndarray, steps: int = 120, size: int = 384,
          min_texts: int = 3, decay: float = 1e-4) -> tuple[Network, pa.Array]:
    """The network and its vocabulary, learnt from labelled texts.

    The vocabulary has the words that at least ``min_texts`` of the texts use. Few
    texts are seen at most a few times each, so that the network doesn't learn them
    by heart.
    """
    bounds, tokens = words(recoded(texts, WORDS))
    owned = pa.table({"text": np.repeat(np.arange(len(texts)), np.diff(bounds)), "word": tokens})
    uses = owned.group_by(["text", "word"]).aggregate([]).group_by("word").aggregate([("text", "count")])
    vocabulary = uses.filter(pc.greater_equal(uses["text_count"], min_texts)).sort_by(
        "word")["word"].combine_chunks()
    batch = windows(texts, vocabulary)
    weights = _start(len(vocabulary))
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in weights]
    random, labels = np.random.default_rng(1), toxic.astype(np.float32)
    chosen = np.arange(len(batch.owner))
    early = min(steps, 4 * len(chosen) // size + MIN_EARLY)
    total = early + min(steps, 8 * len(texts) // size + MIN_LATE)
    for step in range(1, total + 1 if len(chosen) and len(batch.word) else 0):
        net = Network(*weights)
        if step == early:
            logits = window_logits(net, batch)
            order = np.lexsort((logits, batch.owner))
            chosen = order[np.append(np.diff(batch.owner[order]) > 0, True)]
        picked = random.choice(chosen, min(size, len(chosen)), replace=False)
        places = batch.places[picked].T
        used, at = np.unique(np.maximum(places, 0), return_inverse=True)
        at = at.reshape(places.shape)
        lengths = np.diff(batch.pair_starts)[used]
        part = Batch(batch.word[used], batch.pairs[ranges(batch.pair_starts[used], lengths)],
                     np.concatenate([[0], np.cumsum(lengths)]), places, picked)
        inputs, gates = _enter(net, part)
        logits, memory = forward(net, gates[:, at], (places >= 0).astype(np.float32))
        slope = (_sigmoid(logits) - labels[batch.owner[picked]]) / len(picked)
        entered, rest = backward(net, memory, slope.astype(np.float32))
        order = np.argsort(at, axis=None, kind="stable")
        firsts = np.searchsorted(at.ravel()[order], np.arange(len(used)))
        on_gates = np.add.reduceat(entered.reshape(2, -1, 3 * HIDDEN)[:, order], firsts, axis=1)
        on_inputs = sum(on_gates[d] @ net.enter[d].T for d in (0, 1))
        on_word = np.zeros_like(net.word)
        on_word[part.word] = on_inputs[:, :WORD_SIZE]
        on_word[-1] = 0
        shares = np.repeat(on_inputs[:, WORD_SIZE:] / lengths[:, None], lengths, axis=0)
        on_pair = np.stack([np.bincount(part.pairs, x, PAIRS) for x in shares.T], 1)
        slopes = [on_word + decay * net.word, on_pair, inputs.T @ on_gates,
                  on_gates.sum(1), *rest]
        rate = 0.02 * min(1.0, (total + early / 10 - step) / (total - early))
        for x, g, (mean, square) in zip(weights, slopes, moments, strict=True):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            x -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return Network(*weights), vocabulary


def toxicity_model(docs: DataFrame, labelled: DataFrame, max_labelled: int = 4000) -> tuple[Network, pa.Array]:
    """The network and its vocabulary, learnt from ``labelled`` (doc_id, toxic) joined to ``docs``.

    If there are more than ``max_labelled`` labels, that many are used, in the order of
    a hash of their id. Rows with a null label don't count.
    """
    labels = labelled.select(F.col("doc_id").cast("long"), "toxic").dropna().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = docs.select(F.col("doc_id").cast("long"), "text").join(
        F.broadcast(labels), "doc_id").orderBy("doc_id").toArrow().combine_chunks()
    texts = pa.concat_arrays([x.cast(pa.string()) for x in sample["text"].chunks] or [pa.array([""])[:0]])
    return train(texts, sample["toxic"].to_numpy())


def score_with(docs: DataFrame, model: tuple[Network, pa.Array]) -> DataFrame:
    """(doc_id, score, predicted) per document; ``predicted`` is 1 from a score of 0.5."""
    net, vocabulary = model

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            found = windows(batch["text"], vocabulary)
            worst = np.maximum.reduceat(
                window_logits(net, found), np.searchsorted(found.owner, np.arange(len(batch))))
            score = _sigmoid(worst.astype(np.float64))
            yield pa.record_batch([batch["doc_id"], pa.array(score),
                                   pa.array((score >= 0.5).astype(np.int32))],
                                  ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int")


def score_toxicity(docs: DataFrame, labelled: DataFrame, max_labelled: int = 4000) -> DataFrame:
    """(doc_id, score, predicted) per document, by a network that learns from ``labelled``.

    Empty and null texts get the score of a window without words; without labels every
    score is low.
    """
    return score_with(docs, toxicity_model(docs, labelled, max_labelled))
