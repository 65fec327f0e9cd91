"""Near-duplicate sets, collocations and the filter audit against brute force.

All texts in these tests are made up.
"""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from kitmetrics.llm import minhash
from kitmetrics.llm.collocations import (
    BLOCK,
    RUN_SLOTS,
    counted_windows,
    find_collocations,
    frequent_blocks,
    packed_counts,
)
from kitmetrics.llm.filter_audit import audit_filters, bit_counts
from kitmetrics.llm.minhash import near_duplicate_sets

SCHEMA = "doc_id long, text string, lang string, source string, digest int, node int, w1 string, part int"


def documents(spark, rows):
    """Documents of (doc_id, text, lang, source), and columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, 1, 2, "x", 3) for row in rows], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if len(found) < size:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)}


def brute_force_groups(texts, size):
    sets = [shingles(x, size) for x in texts]
    group = list(range(len(texts)))
    pairs = [(a, b) for a, b in combinations(group, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return [(len(x), g) for x, g in zip(sets, group, strict=True)]


def test_near_duplicate_sets_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("kitmetrics.llm.minhash.LEADERS", 1)
    random = np.random.default_rng(1)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e", "a b c d e f", "A  b c d e"]
    for length in (4, 9, 20, 60, 300, 2000):
        base = [f"w{x}" for x in random.integers(0, 500, length)]
        for changes in (0, 1, 1, length // 30, length // 15, length // 10, length // 5):
            copy = list(base)
            for place in random.integers(0, length, changes):
                copy[place] = f"new{place}"
            texts.append(" ".join(copy))
    # a chain of neighbours that are similar while its ends aren't
    texts += [" ".join(f"c{x}" for x in range(i, i + 50)) for i in range(0, 40, 4)]
    found = near_duplicate_sets(documents(spark, [(i, x, None, None) for i, x in enumerate(texts)]), 2)
    rows = {x.doc_id: x for x in found.collect()}
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == brute_force_groups(texts, 2)
    assert all(x.kept == (x.doc_id == x.component_id) for x in rows.values())


def test_near_duplicate_sets_compare_few_pairs_of_a_large_group(spark, monkeypatch):
    random = np.random.default_rng(5)
    base = [f"w{x}" for x in random.integers(0, 500, 200)]
    texts = []
    for i in range(240):
        # every fourth copy is edited too much to be linked with most others
        copy = list(base)
        for place in random.choice(200, random.integers(14, 30) if i % 4 == 0 else random.integers(1, 8), False):
            copy[place] = f"new{random.integers(0, 3000)}"
        texts.append(" ".join(copy))
    compared, likely = [], minhash._likely

    def counted(pairs, nodes, min_percent):
        compared.append(pairs.count())
        return likely(pairs, nodes, min_percent)

    monkeypatch.setattr(minhash, "_likely", counted)
    found = near_duplicate_sets(documents(spark, [(i, x, None, None) for i, x in enumerate(texts)]), 2)
    rows = {x.doc_id: x for x in found.collect()}
    assert [(rows[i].n_shingles, rows[i].component_id) for i in range(len(texts))] == brute_force_groups(texts, 2)
    assert sum(compared) < 20 * len(texts)


def test_sets_that_share_edits_with_a_large_group_join_it_by_few_pairs(spark, monkeypatch):
    copies = 40
    centre, edits = range(100), range(1000, 1010)
    sets = [[*centre], *([*centre, *edits, 2000 + i] for i in range(copies))]
    # too far from the centre, but similar to every copy with the same edits
    sets += [[*centre, *edits, *range(3000 + 16 * i, 3016 + 16 * i)] for i in range(copies)]
    hashed = [np.sort(minhash.mixed(np.array(x, np.uint64))) for x in sets]
    full = spark.createDataFrame(
        [(i, x.view(np.int64).tolist()) for i, x in enumerate(hashed)], "node long, shingles array<long>")
    nodes = spark.createDataFrame(
        [(i, bytearray(x.tobytes())) for i, x in enumerate(minhash.registers(hashed))],
        "node long, registers binary")
    placed = spark.createDataFrame(
        [(i, len(x), 0 if i <= copies else i, 0, 0) for i, x in enumerate(sets)],
        "node long, size long, component long, host long, centre long")
    compared, likely = [], minhash._likely

    def counted(pairs, nodes, min_percent):
        compared.append(pairs.count())
        return likely(pairs, nodes, min_percent)

    monkeypatch.setattr(minhash, "_likely", counted)
    links = minhash._further_links(placed, full, nodes, 80).collect()
    assert {max(x) for x in links} == set(range(copies + 1, 2 * copies + 1))
    assert all(min(x) <= copies for x in links)
    assert 0 < sum(compared) < 4 * len(sets)


def test_near_duplicate_sets_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (1, "another text"), (1, text), (None, text), (None, None), (7, f"{text} more")]
    found = near_duplicate_sets(documents(spark, [(*x, None, None) for x in rows]), 2).collect()
    assert Counter((x.doc_id, x.n_shingles, x.component_id, x.kept) for x in found) == Counter([
        (1, 79, 1, True), (1, 79, 1, True), (1, 1, 1, True), (None, 79, 1, False),
        (None, 0, None, False), (7, 80, 1, False)])
    assert near_duplicate_sets(documents(spark, [])).collect() == []


def brute_force_collocations(rows, min_count, most):
    f, n, around = Counter(), Counter(), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(found)
            f.update((lang, *found[i:i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    candidates = {k: a for k, a in f.items() if len(k) > 2 and a >= min_count}
    for (lang, *found), a in candidates.items():
        for k in range(2, len(found)):
            for i in range(len(found) - k + 1):
                inner = (lang, *found[i:i + k])
                around[inner] = max(around[inner], a)
    kept = defaultdict(list)
    for phrase, a in candidates.items():
        lang, *found = phrase
        if 100 * around[phrase] < 80 * a:
            cuts = [(f[lang, *found[:k]], f[lang, *found[k:]]) for k in range(1, len(found))]
            score, _, (left, right) = min(
                (2_000_000 * a // sum(cut), k, cut) for k, cut in enumerate(cuts))
            kept[lang].append((-score, -a, " ".join(found).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                  for lang, found in kept.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1))


def test_collocations_match_brute_force(spark):
    random = np.random.default_rng(2)
    vocabulary = ["the", "The", "été", "new", "york", "a b", "x", "of", "x."]
    signs = [" ", " ", " ", "\t", "  ", ", ", ".", "\n", " ? "]
    rows = [(1, None, "en", None), (2, "", None, None), (None, "new york", "und", None), (3, " . ,", "fr", None)]
    for i in range(60):
        text = "".join(str(random.choice(vocabulary)) + str(random.choice(signs))
                       for _ in range(random.integers(1, 60)))
        rows.append((i % 50, text + "new york city hall" * (i % 3), [None, "en", "und"][i % 3], None))
    found = find_collocations(documents(spark, rows), min_count=3, most=25)
    assert sorted(map(tuple, found.collect())) == brute_force_collocations(rows, 3, 25)
    assert find_collocations(documents(spark, [])).collect() == []


def test_windows_of_a_large_batch_take_little_memory():
    words = np.array([f"word{x}" for x in range(1000)])
    texts = [" ".join(words[np.random.default_rng(i).integers(0, 1000, 1000)]) for i in range(2000)]
    batch = pa.record_batch([pa.array(texts), pa.array(["en"] * len(texts))], ["text", "lang"])
    frequent = np.full((RUN_SLOTS // BLOCK, BLOCK // 8), 255, np.uint8)
    tracemalloc.start()
    assert sum(sum(x["n"].to_pylist()) for x in counted_windows([batch], frequent)) == 2_000_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000


def test_packed_counts_are_small_and_add_up():
    random = np.random.default_rng(4)
    common = random.integers(0, RUN_SLOTS, 500)
    slots = [np.concatenate([random.integers(0, RUN_SLOTS, 1_000_000), np.repeat(common, times)]).astype(np.uint32)
             for times in (1, 4, 2)]
    packed = [packed_counts(x, 6) for x in slots]
    size = sum(len(pa.compress(buffer, codec="lz4", asbytes=True))
               for column in packed[0].columns for buffer in column.buffers() if buffer)
    assert size < 3 * len(slots[0])
    values, counts = np.unique(np.concatenate(slots), return_counts=True)
    found = [block * BLOCK + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
             for batch in frequent_blocks(packed, 6)
             for block, bits in zip(*(x.to_pylist() for x in batch.columns), strict=True)]
    assert sorted(np.concatenate(found)) == values[counts >= 6].tolist()


def test_bit_counts_match_plain_sums():
    random = np.random.default_rng(3)
    for size, groups in ((0, 2), (1, 1), (1000, 7), (5000, 900)):
        values = random.integers(0, 2**32, size, dtype=np.uint64).astype(np.uint32)
        group = np.sort(random.integers(0, groups, size))
        expected = np.zeros((groups, 32), np.int64)
        np.add.at(expected, group, (values[:, None] >> np.arange(32)) & 1)
        assert (bit_counts(values, group, groups) == expected).all()


def fails(text, is_copy):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, failed in {
        "A": len(found) < 200, "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": re.search(r"[#$%&*|]", text), "E": is_copy}.items() if failed}


def test_filter_audit_matches_every_order_run(spark):
    long = " ".join(f"é{i}" for i in range(200))
    texts = [None, "", "a b", "A b", "a b", long, long, f"{long} #", f"{long} {'ABC ' * 30}", "x " * 300,
             "x|" * 300, long.upper(), f"{long} {'x ' * 250}"]
    rows = [(100 - i, x, None, ["web", None, ""][i % 3]) for i, x in enumerate(texts)]
    labels = spark.createDataFrame([(100 - i, i % 2, [0, 1, None][i % 3]) for i in range(0, 11)],
                                   "doc_id long, quality int, toxic int")
    first = {}
    for i, text, _, _ in rows:
        first[text or ""] = min(first.get(text or "", i), i)
    failed = {i: fails(text or "", first[text or ""] < i) for i, text, _, _ in rows}
    found = audit_filters(documents(spark, rows), F.col("source"), labels).collect()
    assert len(found) == 2 * 120 * 5
    given = {(x.part, x.filter_order, x.step): x for x in found}
    for part in ("web", ""):
        ids = [i for i, _, _, source in rows if (source or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                fail = [i for i in ids if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[name] += len(gone)
                row = given[part, "".join(order), step]
                assert tuple(row)[3:9] == (
                    len(left), len(gone), len(fail) - len(gone), sum(failed[i] == {name} for i in ids),
                    sum(i >= 90 and (100 - i) % 2 == 1 for i in gone),
                    sum(i >= 90 and (100 - i) % 3 == 1 for i in gone))
        assert all(x.shapley == shapley[x.filter_order[x.step - 1]] for x in found if x.part == part)


def test_filter_audit_of_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    rows = [(1, "same", None, "web"), (1, "same", None, "web"), (2, "same", None, "web"), (None, "same", None, "web")]
    found = audit_filters(documents(spark, rows), F.col("source"), labels)
    row = found.where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (2, 2, 0)
    row = found.where("filter_order = 'ABCDE' and step = 1").first()
    assert (row.removed, row.good_lost, row.toxic_lost) == (4, 2, 2)
    assert audit_filters(documents(spark, []), F.col("source"), labels).collect() == []
