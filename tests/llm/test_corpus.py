"""Corpus operators against brute-force versions on small invented texts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from paperlake.llm import (
    fingerprints, language, language_model, licenses, mixing, multi_index, packing, simhash, substrings, url_filter,
)
from paperlake.llm.queries import URL_RULES, tokenizer_path
from paperlake.llm.words import coded_words
from paperlake.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, print string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: shared passages, copies, near copies, nulls, blanks, one long text and repeated words."""
    rng = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ka", "lo", "mi", "ra", "te") for b in ("n", "ss", "do", "vi", "é", "Zu")]
    draw = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = draw(30)
    texts = [draw(rng.randint(1, 90)) for _ in range(40)]
    texts += [f"{draw(25)}\n{shared}\t{draw(9)}" for _ in range(6)]
    texts += [texts[3], texts[3], texts[4] + " end", None, "", " \n", "same " * 50, draw(6000)]
    return [(i * 3, t, None, f"s{i % 3}" if i % 7 else None, "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (None, 1), (12, 9), (20, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {3: 3, 4: 3, 5: 3, 20: 3, 8: 8, 9: 8, 12: 8}
    assert connected_components(links.where("a > 100")).count() == 0


def test_simhash_groups(docs, rows):
    def brute(text):
        tokens = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not tokens:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(tokens[i : i + 4]).encode(), 42) for i in range(max(1, len(tokens) - 3))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r[0]: brute(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: (r["print"] % 2**64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}


def test_trie_links_connect_what_is_near():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**20, 400, dtype=np.uint64)
    prints = np.unique((base << np.uint64(4)) | rng.integers(0, 16, 400, dtype=np.uint64))
    a, b = simhash.trie_links(prints, 1, 3)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    same_half = (prints >> np.uint64(63))[:, None] == prints >> np.uint64(63)

    def groups(links):
        label = np.arange(len(prints))
        for _ in prints:
            np.minimum.at(label, links[0], label[links[1]])
            np.minimum.at(label, links[1], label[links[0]])
        return label.tolist()

    assert near[a, b].all()
    assert groups((a, b)) == groups(np.nonzero(near & same_half))


def test_repeated_passages(docs, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        tokens = words(text)
        keep = [True] * len(tokens)
        for i in range(len(tokens) - 19):
            window = tuple(tokens[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        want[doc_id] = ([w for w, k in zip(tokens, keep) if k], len(tokens), keep.count(False))
    found = {r.row.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert {i: (words(r.text), r.n_words, r.n_removed) for i, r in found.items()} == want
    assert found[rows[49][0]].text is None


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack(docs, tokenizer_path(), capacity=64, open_windows=3).toPandas()
    for doc_id, text, *_ in rows:
        ids = encoder.encode(text or "", add_special_tokens=False).ids + [2]
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert (own.doc_tokens == len(ids)).all() and own.length.sum() == len(ids)
    placed = pieces.sort_values(["sequence_id", "offset"])
    lengths = placed.groupby("sequence_id").length
    assert (lengths.cumsum() - placed.length == placed.offset).all()
    sizes = Counter(lengths.sum())
    assert all(size == 64 or (size & (size - 1) == 0 and n == 1) for size, n in sizes.items())


def test_words_are_encoded_once_whatever_follows_them():
    """Made-up texts with marks, special tokens, odd blanks and letters that change when lower-cased."""
    from tokenizers import Tokenizer

    with open(tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    plain, encode = Tokenizer.from_str(definition), packing.WordTokenizer(definition)
    texts = ["Deep nets", "deep, nets.. NETS!", None, " ", "It's <|endoftext|> Not. don't,", "a<|EndOfText|>B", "\u0130x. \u00c9,\u00e9.x!?\u2026a",
             "x1,2y__z we'll 'tis", "\x00a\x1c.b\x85c\u00a0d", "K\u0338 a=\u0338 e\u0301. \u1100\u1161"]
    encode(pa.array(texts[:2]))
    assert set(encode._ids._known) == {b"deep", b"nets", b",", b"..", b"!"}
    found = encode(pa.array(texts))
    assert [ids.tolist() for ids in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcde ", "bb": "vwxyz "}  # two made-up languages
    rows = [(i, "".join(rng.choices(letters[l], k=rng.randint(20, 300))), l) for i in range(160) for l in ("aa", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(table.where("doc_id < 100"), steps=40)
    held_out = language.predict_languages(table.where("doc_id >= 100"), network).join(table, "doc_id").where("lang = lang_pred").count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 %")], "doc_id long, text string")
    assert held_out == 120
    assert {(r.lang_pred, r.score) for r in language.predict_languages(odd, network).collect()} == {("und", 0.0)}


def test_language_gradients_match_differences():
    network = language.ByteNetwork(["a", "b", "c"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    spans = np.random.default_rng(0).integers(97, 105, (4, 6)).astype(np.uint8)
    labels = np.array([0, 1, 2, 1])
    loss = lambda: -np.log(network.label(network.states(spans))[:, np.arange(4), labels]).mean()
    for name, gradient in network.gradients(spans, labels).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight, kept = network.weights[name], network.weights[name][at]
        weight[at] = kept + 1e-4
        above = loss()
        weight[at] = kept - 1e-4
        assert (above - loss()) / 2e-4 == pytest.approx(gradient[at], rel=1e-3)
        weight[at] = kept


def test_mix_stays_within_a_block_of_its_shares(docs, rows):
    shares = mixing.whole_shares({"a": 5, "b": 3, "c": 0.01}, 100)
    taken = Counter()
    for n, (source, slot) in enumerate(mixing.period_slots(shares)):
        taken[source] += 1
        assert slot == n
        assert all(abs(taken[s] - (n + 1) * w / 100) < 1 for s, w in shares.items())
    assert taken == shares
    mixed = mixing.mix(docs, {"s0": 2, "s1": 1, "s2": 1}, block_chars=200)
    assert mixed.columns == [*docs.columns, "mix"] and mixed.count() == len(rows)
    assert {r.source for r in mixed.select("mix.source").collect()} == {"s0", "s1", "s2", ""}
    assert mixing.mix(docs.limit(0)).count() == 0


def test_first_sequences_follow_the_mix(spark, scratch):
    # Made-up documents of 500 words: a source with four times the text of the other, so twice its weight.
    table = spark.range(1500).selectExpr(
        "id AS doc_id", "repeat('the ', 500) AS text", "if(id % 5 = 0, 'small', 'large') AS source"
    )
    # Rows are read again in another order than that in which they were stored.
    mixed = corpus_pipeline.mix_sources(spark, table, scratch).repartition(5, "doc_id")
    pieces = corpus_pipeline.pack_sequences(spark, mixed, scratch).toPandas()
    first = pieces[pieces.sequence_id.isin(sorted(pieces.sequence_id.unique())[:90])]
    small = first.length[first.doc_id % 5 == 0].sum() / first.length.sum()
    assert small == pytest.approx(1 / 3, abs=0.08)


def test_embedding_links(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(0, 0.08, (20, 8)), base[:5]]).tolist()
    vectors += [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4, [1.0] * 3]
    found = multi_index.linked_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).toPandas()
    real = np.array(vectors[:85])
    unit = real / np.linalg.norm(real, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(85)
    for _ in range(10):
        label = np.array([min([label[i], *label[linked[i]]]) for i in range(85)])
    found = found.sort_values("vec_id")
    assert found.n_links.tolist() == linked.sum(1).tolist() + [0] * 5
    assert found.component_id.tolist() == label.tolist() + list(range(85, 90))


def test_choice_of_visits_needs_little_memory():
    rows = np.random.default_rng(8).normal(size=(2000, 8))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    tracemalloc.start()
    index = multi_index.MultiIndex(rows, 2_000_000, 0.9, 0.98)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    walked = index.walk(rows[:20], len(index.books[0]) ** 2)
    places = np.arange(20) * 1500
    assert index.ranks(rows[:20], walked[np.arange(20), places]).tolist() == places.tolist()


@pytest.mark.parametrize("text, license", [
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 1.", "GPL-1.0"),
    ("This work is licensed under the GNU General Public License, version 9.", None),
    ("Licensed under CC BY-SA 3.0", "CC-BY-SA-3.0"),
    ("Licensed under CC BY 3.0", "CC-BY-3.0"),
    ("Copyright 2020 A. Example. This program is free software; you can redistribute it and/or modify it under the terms of"
     " the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or"
     " (at your option) any later version. 59 Temple Place", "GPL-2.0"),
])
def test_related_licenses_are_told_apart(text, license):
    found = licenses.LicenseScanner(licenses.TEMPLATES, 0.8).find(text)
    assert [name for name, *_ in found] == ([license] if license else [])


def test_license_notices(spark):
    texts = [
        "ka lo mi.\nLicensed under the Apache License, Version 2.0.\nra te",
        "released under the mit licence license? no. RELEASED UNDER THE MIT LICENSE!",
        "General public licence of a kind", None, "",
    ]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    notices = {r.doc_id: [(n.license, round(n.dice, 3), n.first_word, n.n_words) for n in r.notices] for r in found}
    assert notices == {0: [("Apache-2.0", 1.0, 3, 7)], 1: [("MIT", 1.0, 7, 5)], 2: [], 3: [], 4: []}
    assert licenses.dice([b"a", b"b", b"a", b"b"], [b"a", b"b"]) == 0.5


def test_url_rules_and_trust(spark):
    link = lambda host: f'<a class=x href="https://{host}/p">'
    pages = [
        (1, "http://A.org/x?q#f", link("friend.net")), (2, "https://www.example.org/es/9", None),
        (3, "https://example.org/en/12", ""), (4, "https://m.shop.com/de/1", ""), (5, "https://bad.net/x", link("m.shop.com")),
        (6, "https://friend.net/", None), (7, None, None), (8, "no scheme", ""), (9, "https://b.org", ""),
    ]
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("www.example.org", "/es/9", "example.org/es/", "block"),
        3: ("example.org", "/en/12", "example.org/en/1", "block"), 4: ("m.shop.com", "/de/1", "com/de/", "block"),
        5: ("bad.net", "/x", None, "block"), 6: ("friend.net", "/", None, "allow"), 7: ("", "", None, "allow"),
        8: ("", "", None, "allow"), 9: ("b.org", "", None, "allow"),
    }


def test_distrust_stays_with_its_site(spark):
    # Made-up sites: many under one provider, two of them blocked, and one site with two names.
    urls = ["http://bad.host.com/de/1", "http://worse.host.com/de/1", "http://bad.host.com/en/1"]
    urls += [f"http://clean{i}.host.com/en/{i}" for i in range(6)] + ["http://www.shop.com/de/", "http://m.shop.com/en/"]
    urls += [f"http://site{i}.org/" for i in range(9)]
    # Links from three trusted sites outweigh one to a blocked one.
    linked = {"http://site0.org/": "liked.net", "http://site1.org/": "liked.net", "http://site2.org/": "liked.net"}
    urls.append("http://liked.net/")
    linked["http://liked.net/"] = "worse.host.com"
    pages = [(i, u, f'<a href="http://{linked[u]}/">' if u in linked else "") for i, u in enumerate(urls)]
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    found = url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), rules)
    blocked = {urls[r.page_id] for r in found.where("verdict = 'block'").collect()}
    assert blocked == {*urls[:3], "http://www.shop.com/de/", "http://m.shop.com/en/"}


def test_fingerprints_locate_edits(spark):
    one = "First line. It goes on!\nSecond line\n\nLast"
    texts = [(one, one), (one, one.replace("Second", "Third")), (one, None), ("", None), ("a.b", "a.\nb")]
    a, b = (fingerprints.fingerprint(F.col(c)) for c in "ab")
    found = spark.createDataFrame(texts, "a string, b string").select(
        (a == b).alias("same"), fingerprints.likeness(a, b).alias("near"), fingerprints.changed_sections(a, b).alias("changed")
    ).collect()
    assert [r.same for r in found] == [True, False, False, True, False]
    assert found[0].near == 1 and found[1].near == pytest.approx(0.75) and found[2].near == 0
    assert found[0].changed == [] and found[1].changed == [1]


def test_text_scores(spark, rows):
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    counts = Counter(w for i, t, *_ in rows if i % 2 for w in [*words((t or "").replace("Z", "z")), "\n"])
    total, kinds = counts.total(), len(counts)
    found = {r.doc_id: r for r in language_model.score_texts(table, table.where("doc_id % 2 = 1")).collect()}
    for doc_id, text, *_ in rows:
        tokens = [*words((text or "").replace("Z", "z")), "\n"]
        base = sum(np.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens)
        row = found[doc_id]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def exact_score(text, training):
    """log10 probability of a text under the same model with exact counts."""
    split = lambda t: [*words(t), "\n"]
    count, pairs = Counter(), Counter()
    for t in training:
        count.update(split(t))
        pairs.update(zip(["\n", *split(t)], split(t)))
    pairs = {p: n for p, n in pairs.items() if n >= language_model.LEAST_PAIRS}
    left, cut, uniform, out = Counter(), language_model.DISCOUNT, language_model.UNIFORM_WEIGHT, 0
    for (before, _), n in pairs.items():
        left[before] += n - cut
    for before, word in zip(["\n", *split(text)], split(text)):
        own = (1 - uniform) * count[word] / count.total() + uniform / (len(count) + 1)
        share = (pairs[before, word] - cut) / count[before] if (before, word) in pairs else 0
        out += np.log10(share + (1 - left[before] / count[before] if count[before] else 1) * own)
    return out


@pytest.mark.parametrize("part_entries", [100_000_000, 400])
def test_text_scores_follow_exact_counts(spark, monkeypatch, part_entries):
    """Every word and every pair seen twice counts, also if the filter comes in several parts."""
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    training = [" ".join(rng.choices(vocabulary, weights, k=60)) for _ in range(150)]
    texts = training[:10] + [" ".join(rng.choices(vocabulary, k=40)) for _ in range(10)] + ["unseen words here", "", None]
    monkeypatch.setattr(language_model, "PART_ENTRIES", part_entries)
    monkeypatch.setattr(language_model, "SEGMENT_ENTRIES", 300 if part_entries == 400 else 2_000_000)
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in language_model.score_texts(frame(texts), frame(training)).collect()}
    for i, text in enumerate(texts):
        assert abs(found[i].score - exact_score(text, training)) <= 2 * np.log10(language_model.STEP) * found[i].n_tokens + 0.3


def test_scoring_holds_little_beside_the_filter():
    """A task that scores 32 MB of text, 5 million words, needs far less than a vector of numbers for each."""
    rng = np.random.default_rng(9)
    lines = [" ".join(f"w{i}" for i in rng.integers(0, 100_000, 5000)) for _ in range(100)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000)), pa.array(lines * 10), pa.nulls(1000, pa.binary())], ["doc_id", "text", "steps"])
    empty = language_model.CountFilter(np.zeros(0, np.uint64), np.zeros(0))
    part = language_model.FilterPart(1, [(0, int(empty.size), empty.bits.tobytes())])
    held = np.arange(1, dtype=np.uint64), np.ones(1, np.int64)
    score = language_model._score_rows(SimpleNamespace(value=part), SimpleNamespace(value=held), 10, 10)
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in score(iter([batch]))) == 1000 + 1000 * 5001
        assert tracemalloc.get_traced_memory()[1] < 300 << 20
    finally:
        tracemalloc.stop()


def test_coded_words_are_the_words_of_each_text():
    texts = pa.array(["left out", None, "", " a B\x0b\x0cc  \u00c9 x ", "\n ", "b", "left out"]).slice(1, 5)
    distinct, at, sizes = coded_words(texts, b"\n")
    expected = [[*(w.encode() for w in words((t or "").replace("B", "b"))), b"\n"] for t in texts.to_pylist()]
    assert sizes.tolist() == [len(t) for t in expected]
    assert distinct[at].tolist() == [xxhash.xxh64_intdigest(w) for t in expected for w in t]


def test_count_filter_rounds_down():
    keys = np.random.default_rng(4).integers(0, 2**63, 5000, dtype=np.uint64)
    counts = np.random.default_rng(5).integers(1, 10_000, 5000)
    found = language_model.CountFilter(keys, counts).counts(keys)
    assert (found >= counts / language_model.STEP * 0.999).all()
    assert (found <= counts * 1.001).mean() > 0.97
    others = np.random.default_rng(6).integers(0, 2**63, 5000, dtype=np.uint64)
    assert (language_model.CountFilter(keys, counts).counts(others) > 0).mean() < 0.03
