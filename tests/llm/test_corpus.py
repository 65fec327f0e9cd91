"""Corpus operators against brute force, round trips and planted cases.

All texts, names, numbers and keys in these tests are made up.
"""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from kitmetrics.llm import hidden_markov, passages, personal_data, phrase_index, pieces, simhash, toxicity, warc
from kitmetrics.llm.exact_copies import exact_duplicate_groups
from kitmetrics.llm.site_lines import without_site_lines

LONG = " ".join(f"word{i % 97}" for i in range(20_000))
ODD = [None, "", " \n\t ", "One", "two Words", "É é É", "a b c d e", "A B C D E", "a b c d e", LONG]


def documents(spark, texts):
    """Documents with these texts, and further columns whose names the operators use inside."""
    rows = [(i, t, "host", 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, fingerprint int, start int, word string")


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("largest", [False, True])
def test_exact_copies_in_runs(spark, monkeypatch, largest):
    monkeypatch.setattr("kitmetrics.llm.exact_copies.RUN_ROWS", 4)
    texts = [*ODD, *["Copy"] * 30, *["copy"] * 11]
    found = by_id(exact_duplicate_groups(documents(spark, texts), largest))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        same = [k for k, x in enumerate(texts) if lower(x) == lower(text)]
        keep = max(same) if largest else min(same)
        assert found[i][1:] == (keep, len(same), keep == i,
                                hashlib.sha256(lower(text).encode()).hexdigest())


def test_exact_copies_in_runs_with_missing_and_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr("kitmetrics.llm.exact_copies.RUN_ROWS", 4)
    rows = [*[(i % 7, "Copy") for i in range(30)], *[(None, "copy")] * 5, *[(None, "none")] * 9, (3, "one")]
    found = exact_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = {"copy": (0, 35), "none": (None, 9), "one": (3, 1)}
    assert sorted(((x.doc_id, x.keep_id, x.group_size) for x in found), key=str) == sorted(
        ((i, *groups[t.lower()]) for i, t in rows), key=str)


def test_simhash_groups_match_all_pairs(spark):
    near = LONG.split()[:400]
    texts = [*ODD, *(" ".join([*near[:k], "new", *near[k:]]) for k in range(0, 400, 40))]
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
        prints.append(sum(1 << b for b in range(64)
                          if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            group[a] = min(group[b] for b, y in enumerate(prints) if (x ^ y).bit_count() <= 3)
    found = by_id(simhash.near_duplicate_groups(documents(spark, texts)))
    assert [found[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_near_fingerprints_match_all_pairs(spark):
    random = np.random.default_rng(0)
    values = [int(x) for x in random.integers(-2**63, 2**63 - 1, 40)]
    values += [v ^ (1 << int(a) | 1 << int(b)) for v in values for a, b in random.integers(0, 63, (4, 2))]
    values = sorted({*values, 0, -1})
    pairs = simhash.near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = [tuple(sorted(x)) for x in pairs.collect()]
    expected = [(a, b) for a in values for b in values
                if a < b and ((a ^ b) % 2**64).bit_count() <= 3]
    assert sorted(found) == expected


def test_site_lines(spark):
    texts = [None, "", *(f"Own line {i}\nShared  Footer\n" for i in range(6)), "Own line 0\nlast"]
    found = by_id(without_site_lines(documents(spark, texts), F.col("source"), 0.3, 5))
    assert [found[i]["text"] for i in range(len(texts))] == [
        None, "", *(f"Own line {i}\n" for i in range(6)), "Own line 0\nlast"]
    start, stop = found[2]["removed"]
    assert texts[2][start:stop] == "Shared  Footer"


def test_lines_of_small_sites_and_of_texts_that_share_an_id(spark):
    rows = [(1, "small", f"One {i}\nFooter") for i in range(3)] + [(None, "pair", f"{i}\nSame") for i in range(2)]
    rows += [(i, "large", f"Text {i}\n{'Chance' if i < 4 else i}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = sorted(x.text for x in without_site_lines(docs, F.col("source")).collect())
    assert found == sorted(["One 0\n", "One 1\n", "One 2\n", "0\n", "1\n", *(x[2] for x in rows[5:])])


def test_sites_that_are_mostly_navigation_lose_it(spark):
    menu = "\n".join(f"Made up menu entry number {i}" for i in range(6))
    texts = [f"{menu}\nPage {i} on w{i * 7919}" for i in range(200)]
    docs = documents(spark, texts).withColumn("n_chars", F.char_length("text"))
    found = by_id(corpus_pipeline.drop_site_lines(spark, docs, ""))
    assert [found[i]["text"] for i in range(200)] == [f"Page {i} on w{i * 7919}" for i in range(200)]


def test_repeated_lines_keep_the_first_place(spark, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT_SHARE", 0.05)
    random = np.random.default_rng(0)
    known = ["Home", "a  b", "The Same line of many texts", "odd\tone", "", " ", *(f"line number {i}" for i in range(40))]
    texts = [None, "", *("\n".join(random.choice(known, 6)) for _ in range(40)), "A B\nhome\nlast"]
    met, expected = set(), []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = tuple(line.lower().split())
            kept += words if words not in met else ()
            met.add(words)
        expected.append(kept)
    found = by_id(passages.without_repeated_passages(documents(spark, texts)))
    assert [(found[i]["text"] or "").lower().split() for i in range(len(texts))] == expected
    assert found[0]["text"] is None


def test_repeated_passages_within_lines(spark):
    random = np.random.default_rng(0)

    def fresh(size):
        return [f"w{x}" for x in random.integers(0, 10**6, size)]

    copied = [fresh(60) for _ in range(50)]
    first = [" ".join([*fresh(80), *x, *fresh(50)]) for x in copied]
    later = [" ".join([*fresh(70), *x, *fresh(90)]) for x in copied]
    texts = [*first, *later, " ".join(["WORD!!"] * 155), " ".join(["Word!!"] * 90), later[0].upper()]
    found = by_id(passages.without_repeated_passages(documents(spark, texts)))
    assert all(found[i]["removed"] is None for i in range(50))
    shares = []
    for i, passage in enumerate(copied):
        start, stop = found[50 + i]["removed"]
        gone = later[i][start:stop].split()
        assert " ".join(gone) in " ".join(passage)
        shares.append(len(gone) / 60)
    assert min(shares) > 0.4 and np.mean(shares) > 0.75
    assert len(found[100]["text"].split()) == 40 + 155 % 40
    assert len(found[101]["text"].split()) == 90 % 40
    assert found[102]["text"] == ""


@pytest.mark.parametrize("block", [2, 100])
def test_benchmark_matches(spark, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK_ITEMS", block)
    items = spark.createDataFrame(
        [(1, "one two three four"), (2, "Five, six!"), (3, None), (4, "?"), (10, "two three four five")],
        "item_id long, text string")
    texts = [None, "", "zero ONE-two three; nine", "six five six five", "five", "three one x two",
             "one two three four five", "four"]
    found = by_id(phrase_index.benchmark_matches(documents(spark, texts), items, 3, 3))
    assert [found[i]["n_words"] for i in range(8)] == [0, 0, 5, 4, 1, 4, 5, 1]
    assert [found[i]["items"] for i in range(8)] == [[], [], [1], [2], [], [], [1, 10], []]
    assert found[2]["hits"] == [1, 2, 3]
    assert found[3]["hits"] == [1, 2]
    assert found[6]["hits"] == [0, 1, 2, 3, 4]
    assert found[5]["near_items"] == [1]


def test_index_files_hold_few_segments(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 10)
    docs = documents(spark, [f"text {i}" for i in range(20)]).coalesce(1)
    phrase_index.write_index(docs, str(tmp_path / "index"))
    rows = spark.read.parquet(str(tmp_path / "index")).groupBy(F.input_file_name()).count().collect()
    assert sum(x["count"] for x in rows) == 20
    assert max(x["count"] for x in rows) <= phrase_index.FILE_SEGMENTS


def vocabulary():
    return pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_round_trip_and_are_the_best(spark):
    known, texts = vocabulary(), [*ODD, "  two  spaces \n\n ", "▁ marker", "日本語 \x00 ​", "thinner Straßen"]
    docs = documents(spark, texts)
    encoded = pieces.encode_documents(docs, known)
    assert all(row["decoded_exactly"] for row in encoded.collect())
    decoded = by_id(pieces.decode_documents(encoded, known))
    assert [decoded[i]["text"] for i in range(len(texts))] == [x or "" for x in texts]
    ids, text = by_id(encoded)[len(texts) - 1]["piece_ids"], b" thinner Stra\xc3\x9fen"
    best = {0: 0.0}
    for stop in range(1, len(text) + 1):
        options = [best[start] + known.scores[known.pieces.index(text[start:stop])]
                   for start in best if text[start:stop] in known.pieces[259:]]
        if options:
            best[stop] = max(options)
    assert sum(known.scores[ids]) == pytest.approx(best[len(text)])


def test_address_parts_may_have_any_number_of_leading_zeros():
    long = "0" * 5000 + ".001.2.255"
    assert personal_data.base_spans(long) == [(0, 1, len(long))]
    assert personal_data.base_spans("1.2.3." + "9" * 5000) == []


def test_personal_data(spark):
    texts = [None, "", "Mail a.b@mail.example.com, then c@x or @d.e",
             "é 10.0.0.1 and 10.0.0.256, 4111 1111 1111 1111 or 4111111111111112",
             "Call +1 (555) 010-9999.", *["password=0123456789abcdef01"] * 5]
    found = by_id(personal_data.find_personal_data(documents(spark, texts)).select(
        "doc_id", personal_data.span_names(F.col("base")).alias("base"),
        personal_data.span_names(F.col("spans")).alias("spans")))
    assert [found[i]["base"] for i in range(6)] == [
        "", "", "email:5:25", "ip:2:10,card:27:46", "phone:5:22", ""]
    assert found[5]["spans"] == "secret:9:27"


def test_labelers_reliabilities():
    random = np.random.default_rng(0)
    real = random.random(20_000) < 0.3
    rates = np.array([[0.1, 0.2, 0.05], [0.9, 0.7, 0.8]])
    votes = random.random((20_000, 3)) < rates[real.astype(int)]
    rows, counts = np.unique(votes, axis=0, return_counts=True)
    found, _ = personal_data.reliabilities(rows.astype(float), counts)
    assert np.abs(found - rates).max() < 0.05


def test_toxicity_on_held_out_texts(spark):
    random = np.random.default_rng(0)
    words = [f"{a}{b}" for a in ("mo", "ra", "ti", "lu", "ke") for b in ("na", "so", "vi", "pe")]
    texts = [" ".join(random.choice(words, 60)) for _ in range(600)]
    toxic = [i % 3 == 0 for i in range(600)]
    texts = [f"{t} you grumbleface {t}" if bad else t for t, bad in zip(texts, toxic, strict=True)]
    texts += [f"{' '.join(random.choice(words, 3000))} grumbleface", None, ""]
    labels = spark.createDataFrame([(i, int(toxic[i])) for i in range(400)], "doc_id long, toxic int")
    found = by_id(toxicity.score_toxicity(documents(spark, texts), labels))
    assert np.mean([found[i]["predicted"] == toxic[i] for i in range(400, 600)]) > 0.95
    assert [found[i]["predicted"] for i in (600, 601, 602)] == [1, 0, 0]


def test_network_slopes():
    net = toxicity.Network(*(x.astype(np.float64) for x in toxicity._start(3)))
    random = np.random.default_rng(0)
    entered, mask = random.normal(size=(2, 5, 2, 24)), np.ones((5, 2))
    mask[3:, 1] = 0
    slopes, _ = toxicity.backward(net, toxicity.forward(net, entered, mask)[1], np.ones(2))
    for place in ((0, 0, 0, 0), (0, 2, 1, 9), (1, 4, 0, 20), (1, 1, 1, 3)):
        moved = entered.copy()
        moved[place] += 1e-3
        change = (toxicity.forward(net, moved, mask)[0] - toxicity.forward(net, entered, mask)[0]).sum()
        assert slopes[place] == pytest.approx(change / 1e-3, rel=0.02, abs=1e-4)


def test_language_model_scores(spark):
    texts = [*ODD, *["the cat sat on the mat"] * 20, *["le chat est sur le tapis"] * 20, "cat unseen"]
    docs = documents(spark, texts)
    found = by_id(hidden_markov.score_texts(docs, F.col("doc_id") < len(texts) - 1))
    learnt = [[*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None] for t in texts[:-1]]
    count = {w: sum(x.count(w) for x in learnt) for x in learnt for w in x}
    total = sum(count.values())
    for i, text in enumerate(texts):
        words = [*re.findall(r"[^\x20\x09-\x0D]+", lower(text)), None]
        base = sum(np.log10((count.get(w, 0) + 1) / (total + len(count) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(base)
        assert found[i]["n_known"] == sum(w in count for w in words)
        assert np.isfinite(found[i]["score"])
    assert found[15]["score"] > found[15]["base_score"]


def test_rare_words_count_for_their_own_row(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COMMON_SHARE", 0.1)
    texts = [*["the cat"] * 20, "the odd bird", "the grey whale sang", "the last fox"]
    ids = [*range(20), 20, 20, None]
    rows = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    found = hidden_markov.score_texts(rows, F.lit(True)).collect()
    count = {w: " ".join(texts).split().count(w) for w in " ".join(texts).split()} | {None: len(texts)}
    floor = sum(count.values()) + len(count) + 1
    expected = [(len(t.split()) + 1, sum(np.log10((count[w] + 1) / floor) for w in [*t.split(), None]))
                for t in texts]
    assert sorted((x.n_known, x.base_score) for x in found) == [
        (n, pytest.approx(score)) for n, score in sorted(expected)]


def test_forward_recursion_sums_over_all_paths():
    random = np.random.default_rng(0)
    model = hidden_markov.from_counts(*(random.random(s) for s in ((2,), (2, 2), (hidden_markov.SYMBOLS, 2))))
    symbols = np.array([5, 7, 5, 9], np.uint16)
    total = 0
    for path in np.ndindex(2, 2, 2, 2):
        p = model.start[path[0]]
        for t, state in enumerate(path):
            p *= model.emit[symbols[t], state] * (model.move[path[t - 1], state] if t else 1)
        total += p
    found = hidden_markov.log_likelihood(model, np.tile(symbols, 2), np.array([0, 4, 8]))
    assert found == pytest.approx([np.log10(total)] * 2)


def test_archive_records(spark, tmp_path):
    page = ("<html><head><title>A &amp; B</title><script>x<p></script></head>"
            "<body><p>One <b>two</b></p><!-- no --><a href='/next'>Go</a></body></html>")
    rows = [("<urn:a>", "http://h.example/x", "2025-01-01", None,
             f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n{page}"), ("<urn:b>", None, None, "sha1:X", None)]
    records = warc.derive_records(spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, payload_digest string, http string"))
    found = {(x["refers_to"], x["record_type"]): x for x in records.collect()}
    assert len(found) == 4
    assert found["<urn:a>", "conversion"]["content"] == "A & B\nOne two\nGo"
    assert found["<urn:a>", "metadata"]["content"] == (
        "title: A & B\r\noutlink: http://h.example/next L a/@href\r\n")
    assert found["<urn:b>", "conversion"]["source_digest"] == "sha1:X"
    warc.write_warc(records, str(tmp_path / "warc"))
    text = "".join(x[0] for x in spark.read.text(str(tmp_path / "warc"), wholetext=True).collect())
    assert text.count("WARC/1.1\r\n") == 4 and "WARC-Refers-To: <urn:a>\r\n" in text


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where("doc_id < 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (exact_duplicate_groups(none), simhash.near_duplicate_groups(none),
                  without_site_lines(none, F.col("source")), passages.without_repeated_passages(none),
                  phrase_index.benchmark_matches(none, items), personal_data.find_personal_data(none),
                  pieces.encode_documents(none, vocabulary()), toxicity.score_toxicity(none, labels),
                  hidden_markov.score_texts(none, F.lit(True))):
        assert found.count() == 0


def test_words_between_texts_stay_apart():
    bounds, found = phrase_index.words(phrase_index.recoded(pa.array(["a-B", None, " c"]), phrase_index.WORDS))
    assert bounds.tolist() == [0, 2, 2, 3] and found.to_pylist() == ["a", "b", "c"]


@pytest.mark.parametrize("block", [1, 100])
def test_missing_and_repeated_ids(spark, monkeypatch, block):
    monkeypatch.setattr(phrase_index, "BLOCK_ITEMS", block)
    passage = " ".join(f"This is made up sentence number {i} of many." for i in range(8))
    rows = [(None, passage), (1, f"First.\n{passage}"), (1, f"First.\n{passage}"), (1, f"Same id.\n{passage}"),
            (2, f"Second.\n{passage}"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(x.doc_id, x.text) for x in passages.without_repeated_passages(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, ""), *rows[1:4], (2, "Second.\n"), rows[5]], key=str)
    items = spark.createDataFrame([(None, "of many this is"), (7, "sentence number 3 of"), (7, "sentence number 3 of")],
                                  "item_id long, text string")
    matches = phrase_index.benchmark_matches(docs, items, 4).collect()
    assert sorted(x["items"] for x in matches) == [[], *[[7]] * 5]
    assert sorted(len(x["hits"]) for x in matches) == [0, *[7 * 4 + 3] * 5]


def test_one_of_many_copies_keeps_its_text(spark):
    page = "\n".join(f"Made up line {i} of a page that has copies" for i in range(6))
    texts = [f"{page}\nShared footer"] * 6 + [
        f"Only page {i} tells about w{i * 7919} and x{i * 104729}\nShared footer" for i in range(60)]
    docs = documents(spark, texts).withColumn("n_chars", F.char_length("text"))
    kept = corpus_pipeline.keep_one_of_near_duplicates(
        spark, corpus_pipeline.drop_site_lines(spark, docs, "").checkpoint(), "")
    found = [x.text.strip() for x in kept.collect()]
    assert found.count(page) == 1
    assert not any("footer" in x for x in found)


def test_pipeline_stages_on_odd_rows(spark, tmp_path):
    random = np.random.default_rng(0)
    words = [f"{a}{b}" for a in ("mo", "ra", "ti", "lu", "ke") for b in ("na", "so", "vi", "pe")]
    texts = [" ".join(random.choice(words, 60)) for _ in range(200)]
    texts = [f"{t} you grumbleface {t}" if i % 3 == 0 else t for i, t in enumerate(texts)]
    leaked = " ".join(f"question{i}" for i in range(12))
    rows = [(i, f"{t}\nShared footer" if i % 2 else t) for i, t in enumerate(texts)]
    rows += [(1, rows[1][1]), (1, texts[7][::-1]), (None, texts[1]), (None, texts[8][::-1]), (201, rows[1][1]), (202, f"{texts[4][:200]} {leaked}"), (203, None), (204, "")]
    docs = spark.createDataFrame([(i, t, None, None, len(t or ""), i) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, removed long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(None, 1), (5, None)],
                          "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, leaked), (None, None)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    kept, ids = docs, []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / str(i)))
        kept = spark.read.parquet(str(tmp_path / str(i)))
        ids.append(sorted(-1 if x.doc_id is None else x.doc_id for x in kept.select("doc_id").collect()))
        assert i == 4 or kept.columns == docs.columns
    assert np.mean([(i in ids[0]) == (i % 3 > 0) for i in range(200)]) > 0.95
    assert ids[0].count(1) == 3 and ids[0].count(-1) == 2 and {201, 202, 203, 204} < set(ids[0])
    assert ids[1] == ids[0]
    assert ids[2].count(1) == 2 and ids[2].count(-1) == 1
    assert {*ids[2]} == {*ids[0]} - {201, 204}
    assert ids[3] == ids[4] == [x for x in ids[2] if x != 202]
    lines = spark.read.parquet(str(tmp_path / "1"))
    assert lines.where("text like '%footer%' or n_chars != char_length(text)").count() == 0
    none = docs.where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, str(tmp_path)).count() == 0


def test_held_out_texts_teach_the_language_model_nothing(spark):
    texts = [f"the {a} saw the {b} by the river {i % 5}" for i, (a, b) in enumerate(
        [("cat", "dog"), ("dog", "bird"), ("bird", "cat")] * 10)]

    def scores(held_out):
        found = hidden_markov.score_texts(documents(spark, [*texts, held_out]), F.col("doc_id") < len(texts))
        return {i: (x.n_known, x.base_score, x.score) for i, x in by_id(found).items() if i < len(texts)}

    assert scores("new words " * 50) == scores("river bird")
