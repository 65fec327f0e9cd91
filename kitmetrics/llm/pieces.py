"""SentencePiece encoding and decoding of documents with a given vocabulary.

The pieces stand in a double-array trie over their UTF-8 bytes. A Viterbi search
finds the pieces with the greatest sum of log scores, for all distinct words of a
batch at once: each step follows one byte of every word that still runs. A
character without a piece becomes one piece per byte. White space is a part of
the text (a marker at the start of the next piece), so decoding gives the text
back exactly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import byte_ends, ranges, recoded, text_steps

MARKER = "▁"
SPACE, LINE_END = 0x20, 0x0A


class Trie(NamedTuple):
    """A double array: from state s, byte b leads to t = base[s] + b if check[t] == s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


class Vocabulary(NamedTuple):
    """Pieces by id (a space stands for the marker), log scores, ids of bytes, and the trie."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: Trie


def build_trie(words: dict[bytes, int]) -> Trie:
    """The double-array trie that leads each word to its number."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for word, number in words.items():
        node = 0
        for byte in word:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = number
    # Nodes with one child fill holes from the front, the others go on from where the last one went.
    size = 4 * len(children) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1), np.full(size, -1)
    taken = bytearray(size)
    taken[0] = 1
    free, onward, waiting = 1, 1, deque([(0, 0)])
    while waiting:
        node, state = waiting.popleft()
        value[state] = ends.get(node, -1)
        codes = sorted(children[node])
        if not codes:
            continue
        if len(codes) == 1:
            free = taken.index(0, max(free, codes[0] + 1))
            start = free - codes[0]
        else:
            start = onward
            while any([taken[start + code] for code in codes]):
                start += 1
            onward = start
        base[state] = start
        for code in codes:
            taken[start + code] = 1
            check[start + code] = state
            waiting.append((children[node][code], start + code))
    last = len(taken.rstrip(b"\0")) + 256
    base, check, value = (x[:last].astype(np.int32) for x in (base, check, value))
    return Trie(base, check, value)


def load_vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file that has byte pieces.

    A file of merge ranks has no log scores. Its pieces get those of Zipf's law: the
    piece of rank r has a probability in proportion to 1 / (r + 1).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = len(model)
    names = [model.id_to_piece(i) for i in range(n)]
    scores = np.array([model.get_score(i) for i in range(n)], np.float64)
    special = np.array([model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                        for i in range(n)])
    is_byte = np.array([model.is_byte(i) for i in range(n)])
    if is_byte.sum() != 256:
        raise ValueError("the model has no byte pieces, so it can't encode every text")
    texts = ~special & ~is_byte
    if any(MARKER in names[i].lstrip(MARKER) or "\n" in names[i] for i in np.flatnonzero(texts)):
        raise ValueError("the model has pieces that reach from one word into the next")
    ranked = np.sort(-scores[texts & (scores > -n)])
    if len(ranked) and (ranked == np.arange(len(ranked)) + ranked[0]).all():
        scores = -np.log1p(-scores) - np.log(np.sum(1 / np.arange(1.0, n)))
    byte_ids = np.zeros(256, np.int32)
    pieces = [b""] * n
    for i in range(n):
        if is_byte[i]:
            pieces[i] = bytes([int(names[i][3:5], 16)])
            byte_ids[pieces[i][0]] = i
        elif texts[i]:
            pieces[i] = names[i].replace(MARKER, " ").encode()
    scores[~texts] = scores[texts].min() - 10
    return Vocabulary(pieces, scores, byte_ids,
                      build_trie({pieces[i]: int(i) for i in np.flatnonzero(texts)}))


def segment_words(vocabulary: Vocabulary, data: np.ndarray,
                  bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each word: where its ids begin (and the last word's end), and the ids."""
    (base, check, value), scores = vocabulary.trie, vocabulary.scores
    unknown = scores.min()
    starts, ends = bounds[:-1], bounds[1:]
    n = len(starts)
    # A word has a node before each of its bytes and one at its end.
    best = np.full(len(data) + n, -np.inf)
    best[starts + np.arange(n)] = 0
    length = np.ones(len(best), np.int32)
    piece = np.zeros(len(best), np.int32)
    owner = np.repeat(np.arange(n), ends - starts)
    piece[np.arange(len(data)) + owner + 1] = vocabulary.byte_ids[data]
    fallback = piece.copy()
    width = np.select([data < 0x80, data < 0xC0, data < 0xE0, data < 0xF0], [1, 0, 2, 3], 4)
    order = np.argsort(starts - ends, kind="stable")
    sizes = (starts - ends)[order]
    for i in range(-sizes[0] if n else 0):
        word = order[:np.searchsorted(sizes, -i)]
        word = word[width[starts[word] + i] > 0]
        at = starts[word] + i
        before = best[at + word]
        after = at + width[at] + word
        worse = before + unknown > best[after]
        best[after[worse]] = before[worse] + unknown
        length[after[worse]], piece[after[worse]] = 1, fallback[after[worse]]
        begin, state = at, np.zeros(len(at), np.int32)
        while len(at):
            onward = base[state] + data[at]
            going = check[onward] == state
            word, begin, before, at, state = (
                x[going] for x in (word, begin, before, at + 1, onward))
            found = value[state]
            node = at + word
            reached = before + scores[found]
            better = (found >= 0) & (reached > best[node])
            node = node[better]
            best[node], piece[node] = reached[better], found[better]
            length[node] = (at - begin)[better]
            more = at < ends[word]
            word, begin, before, at, state = (x[more] for x in (word, begin, before, at, state))
    chosen = np.zeros(len(best), bool)
    node, first = ends + np.arange(n), starts + np.arange(n)
    while len(node):
        running = node > first
        node, first = node[running], first[running]
        chosen[node] = True
        node = node - length[node]
    total = np.concatenate([[0], np.cumsum(chosen)])
    return total[np.append(starts + np.arange(n), len(best))], piece[chosen]


def encode_texts(vocabulary: Vocabulary, texts: pa.StringArray) -> pa.ListArray:
    """The piece ids of each text; none for an empty one."""
    spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
    data, bounds = byte_ends(recoded(spaced))
    data = data[:bounds[-1]]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    cut[1:-1] |= (data[1:] == SPACE) & (data[:-1] != SPACE)
    cut[1:-1] |= (data[1:] == LINE_END) | (data[:-1] == LINE_END)
    places = np.flatnonzero(cut)
    found = pa.BinaryArray.from_buffers(
        pa.binary(), len(places) - 1,
        [None, pa.py_buffer(places.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    codes = found.indices.to_numpy()
    starts, ids = segment_words(vocabulary, *byte_ends(found.dictionary))
    counts = np.diff(starts)[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(places, bounds)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(ids[ranges(starts[codes], counts)]))


def decode_ids(vocabulary: Vocabulary, ids: pa.ListArray) -> list[bytes]:
    """The UTF-8 text of each list of piece ids."""
    pieces = vocabulary.pieces
    bounds, flat = ids.offsets.to_pylist(), ids.values.to_pylist()
    return [b"".join([pieces[i] for i in flat[a:b]])[1:] for a, b in zip(
        bounds, bounds[1:], strict=False)]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, piece_ids, n_pieces, decoded_exactly) per document.

    An empty or null text has no pieces. ``decoded_exactly`` tells whether decoding
    ``piece_ids`` gave the text back.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            texts = recoded(batch["text"])
            ids = encode_texts(vocabulary, texts)
            same = [a == b for a, b in zip(decode_ids(vocabulary, ids),
                                           texts.cast(pa.binary()).to_pylist(), strict=True)]
            yield pa.record_batch([batch["doc_id"], ids, pc.list_value_length(ids), pa.array(same)],
                                  ["doc_id", "piece_ids", "n_pieces", "decoded_exactly"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece_ids array<int>, n_pieces int, decoded_exactly boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, text) of documents that ``encode_documents`` returned; null ids give no text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.concat_arrays([pc.fill_null(batch["piece_ids"], [])])
            texts = [x.decode(errors="replace") for x in decode_ids(vocabulary, ids)]
            yield pa.record_batch([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "piece_ids").mapInArrow(run, "doc_id long, text string")
