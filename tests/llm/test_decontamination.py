"""Removal of benchmark passages against a search for every window."""

from __future__ import annotations

import random
import re

import pytest

from paperlake.llm import decontamination

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables():
    """Made-up texts and test items, among them copies, short items, nulls and one long item."""
    rng = random.Random(5)
    vocabulary = ["a", "b", "c", "été", "Dog", "x9", "the"]
    draw = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, draw(rng.randint(11, 40))) for i in range(12)]
    items += [(90, items[0][1].upper()), (91, "one-off, Phrase"), (92, "lone"), (93, None), (94, " ?! "), (None, items[1][1]), (95, draw(300))]
    docs = [draw(rng.randint(1, 60)) for _ in range(30)]
    for i in range(12):
        text = items[i][1].split(" ")
        docs.append(f"{draw(8)}. {'-'.join(text[2:14])}\n{draw(5)}")
    docs += [items[3][1], items[3][1], "ONE off! phrase: stays", "a lone word", None, "", "\t", draw(5000), "zz " * 30]
    return docs, items


def brute(text, items, window):
    tokens, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        size = min(window, len(own))
        runs = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(tokens) - size + 1):
            if tuple(tokens[i : i + size]) in runs:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(tokens), [w for i, w in enumerate(tokens) if i not in hit], sorted(found)


@pytest.mark.parametrize("automaton_words", [200_000, 150])
def test_matches_search_for_every_window(spark, tables, monkeypatch, automaton_words):
    docs, items = tables
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    rows = spark.createDataFrame([(i, t, "other", 1) for i, t in enumerate(docs)], "doc_id long, text string, spans string, items int")
    cut = decontamination.remove_benchmark_passages(rows, spark.createDataFrame(items, "item_id long, text string"), window=6)
    found = {r.row.doc_id: (r.n_words, words(r.text), r["items"]) for r in cut.collect()}
    assert found == {i: brute(t, items, 6) for i, t in enumerate(docs)}


def test_parts_of_a_long_item_share_their_windows(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(100))
    monkeypatch.setattr(decontamination, "PART_WORDS", 7)
    docs = spark.createDataFrame([(i, " ".join(f"w{j}" for j in range(i, i + 10))) for i in range(91)], "doc_id long, text string")
    cut = decontamination.remove_benchmark_passages(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.text for r in cut.collect()} == {""}


def test_share_of_a_short_item(spark):
    items = spark.createDataFrame([("q", "red green blue black")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "The green, blue sea."), (2, "a black and red one")], "doc_id long, text string")
    cut = decontamination.remove_benchmark_passages(docs, items, coverage=0.5).collect()
    assert {r.row.doc_id: (r.text, r["items"]) for r in cut} == {1: ("The  sea.", ["q"]), 2: ("a black and red one", [])}


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text"), (1, None)], "doc_id long, text string")
    assert {(r.text, r.n_words) for r in decontamination.remove_benchmark_passages(docs, items).collect()} == {("some text", 2), (None, 0)}
    assert decontamination.remove_benchmark_passages(docs.limit(0), items).count() == 0
