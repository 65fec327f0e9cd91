"""Personal data in documents: fixed patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, payment cards and international phone numbers are
found by pattern. Other candidates (keys and passwords, national phone numbers) get
the votes of three labelers: a strict shape, a gazetteer, and the words before.
Expectation-maximisation over all votes of the corpus estimates how reliable each
labeler is and how likely each candidate is real. A logistic classifier learns from
that, with the span's own features, and decides. The corpus enters both steps as
counts per combination of kind, votes and features, of which there are a few hundred.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitmetrics.llm.text import text_steps
from kitmetrics.session import checkpoint_dir

#: Kinds in the order that breaks ties of spans with the same start.
KINDS = ("email", "ip", "card", "phone", "secret")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin within a run of digits whose start failed, hence the look-behind.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATES = (
    ("phone", re.compile(r"(?<![\w+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?!\w)")),
    ("secret", re.compile(r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+", re.ASCII)),
)
SHAPES = {
    "phone": re.compile(r"(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}"),
    "secret": re.compile(r"[0-9a-f]{16,}|[A-Z]{4}[0-9A-Z]{16}|[a-z]{2,4}[_-]\w{16,}"),
}
#: Prefixes of keys that large services hand out, and toll-free area codes.
GAZETTEER = {
    "phone": ("800", "833", "844", "855", "866", "877", "888"),
    "secret": ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "glpat-", "sk-", "sk_live", "xoxb-", "xoxp-"),
}
CONTEXT = {
    "phone": re.compile(r"(?:phone|tel|call|mobile|cell|fax)\W*$", re.IGNORECASE),
    "secret": re.compile(r"(?:password|passwd|pwd|token|secret|key|auth)\W*$", re.IGNORECASE),
}


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = len(before.rstrip(LOCAL_PART)) + done
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
        done = found.end() if found else at + 1
        at = text.find("@", done)


def _is_card(number: str) -> bool:
    digits = [int(x) for x in number if x.isdigit()]
    doubled = sum(digits[-1::-2]) + sum(sum(divmod(2 * x, 10)) for x in digits[-2::-2])
    return 12 <= len(digits) <= 19 and doubled % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, stop) of each span that the fixed patterns find."""
    return sorted([
        *((a, 0, b) for a, b in _emails(text)),
        *((m.start(), 1, m.end()) for m in IP.finditer(text)
          if all(len(x) <= 3 and int(x or 0) <= 255 for x in (y.lstrip("0") for y in m[0].split(".")))),
        *((m.start(), 2, m.end()) for m in CARD.finditer(text) if _is_card(m[0])),
        *((m.start(), 3, m.end()) for m in PHONE.finditer(text)
          if 9 <= sum(x.isdigit() for x in m[0]) <= 15),
    ])


def candidate_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int]]:
    """(start, kind, stop, cell) of further candidates beside the spans that are ``taken``.

    The cell numbers a combination of kind, votes and features.
    """
    found = []
    for number, (kind, pattern) in enumerate(CANDIDATES):
        for m in pattern.finditer(text):
            start, stop = m.span()
            if any(a < stop and start < b for a, _, b in taken):
                continue
            votes = (bool(SHAPES[kind].fullmatch(m[0])),
                     m[0].lstrip("(").startswith(GAZETTEER[kind]),
                     bool(CONTEXT[kind].search(text[max(0, start - 20):start])))
            digits = sum(x.isdigit() for x in m[0]) / len(m[0])
            features = min(3, (stop - start) // 10), int(digits * 3.99)
            cell = np.ravel_multi_index((number, *map(int, votes), *features), (2, 2, 2, 2, 4, 4))
            found.append((start, KINDS.index(kind), stop, int(cell)))
    return found


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[
        np.ndarray, np.ndarray]:
    """How often each labeler votes for false and for real candidates, and how likely each row is real.

    ``votes`` has a row of zeros and ones per combination, ``counts`` how often it occurs.
    """
    real = (votes.sum(1) + 0.5) / (votes.shape[1] + 1)
    rates = np.zeros((2, votes.shape[1]))
    for _ in range(rounds):
        weights = np.stack([1 - real, real]) * counts
        rates = (weights @ votes + 0.5) / (weights.sum(1, keepdims=True) + 1)
        odds = np.log(weights.sum(1) + 1) + votes @ np.log(rates).T + (1 - votes) @ np.log(1 - rates).T
        real = 1 / (1 + np.exp(np.clip(odds[:, 0] - odds[:, 1], -50, 50)))
    return rates, real


def accepted_cells(counts: dict[int, int], rounds: int = 400) -> list[int]:
    """Cells that the span classifier takes for personal data."""
    cells = np.array(sorted(counts), np.int64)
    weight = np.array([counts[x] for x in cells], float)
    kind, *votes, length, digits = np.unravel_index(cells, (2, 2, 2, 2, 4, 4))
    votes = np.stack(votes, 1).astype(float)
    target = np.zeros(len(cells))
    for k in (0, 1):
        target[kind == k] = reliabilities(votes[kind == k], weight[kind == k])[1]
    inputs = np.concatenate([np.eye(2)[kind], votes, np.eye(4)[length], np.eye(4)[digits]], 1)
    slope, share = np.zeros(inputs.shape[1]), weight / max(1.0, weight.sum())
    for _ in range(rounds):
        slope -= inputs.T @ (share * (1 / (1 + np.exp(-inputs @ slope)) - target)) + 1e-4 * slope
    return [int(x) for x in cells[inputs @ slope >= 0]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, base, spans) per document: arrays of (start, kind, stop), by start, then kind.

    ``base`` has what the fixed patterns find, ``spans`` also what the classifier adds.
    Kinds are numbers in ``KINDS``; offsets count characters, and ``stop`` is exclusive.
    Both arrays are empty for a text without findings, an empty and a null text.
    """
    checkpoint_dir(docs.sparkSession)
    names = ("start", "kind", "stop", "cell")
    span = pa.list_(pa.struct([(x, pa.int32()) for x in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_steps(batches):
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            marked = pc.fill_null(pc.match_substring_regex(batch["text"], "[0-9@]"), False)
            for i in np.flatnonzero(marked.to_numpy(zero_copy_only=False)):
                text = batch["text"][int(i)].as_py()
                base = base_spans(text)
                rows = sorted([*((*x, -1) for x in base), *candidate_spans(text, base)])
                found[i] = [dict(zip(names, x, strict=True)) for x in rows]
            yield pa.record_batch([batch["doc_id"], pa.array(found, span)], ["doc_id", "spans"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<start: int, kind: int, stop: int, cell: int>>").checkpoint()
    cells = found.select(F.explode("spans.cell").alias("cell")).where("cell >= 0").groupBy("cell").count()
    accepted = accepted_cells({x["cell"]: x["count"] for x in cells.collect()})
    taken = F.array(*[F.lit(x) for x in [-1, *accepted]])

    def places(keep: Column) -> Column:
        return F.transform(keep, lambda x: F.struct(x["start"], x["kind"], x["stop"]))

    return found.select(
        "doc_id", places(F.filter("spans", lambda x: x["cell"] < 0)).alias("base"),
        places(F.filter("spans", lambda x: F.array_contains(taken, x["cell"]))).alias("spans"))


def span_names(spans: Column) -> Column:
    """``spans`` as text: kind:start:stop, comma-joined."""
    kinds = F.array(*[F.lit(x) for x in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"], x["stop"])), ",")
