"""Collocations against counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from paperlake.llm import collocations


def brute(rows, max_words, least, share, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        total = sum(n for phrase, n in found.items() if len(phrase) == 1)
        phrases = {p: n for p, n in found.items() if len(p) > 1 and n >= least}
        kept = []
        for phrase, a in phrases.items():
            inside = lambda other: any(other[i : i + len(phrase)] == phrase for i in range(len(other) - len(phrase) + 1))
            if any(len(other) > len(phrase) and 100 * n >= share * a and inside(other) for other, n in phrases.items()):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            kept.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, one very frequent word pair, nulls, blanks and a long text."""
    rng = random.Random(11)
    vocabulary = ["New York", "new york city", "red", "GREEN", "été", "of the", "of", "the", "|", "a\tb", "x", " y"]
    draw = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\x0b"]) for _ in range(n))
    texts = [draw(rng.randint(1, 40)) for _ in range(60)] + ["of the " * 200, draw(3000), None, "", " . ", "same text here"] + ["same text here"] * 5
    return [(t, ["en", "en", None, "de", "und"][i % 5]) for i, t in enumerate(texts)]


@pytest.mark.parametrize("group, max_words, least, top", [(100_000, 3, 5, 2000), (40, 3, 5, 7), (40, 4, 3, 2000), (200, 2, 2, 2000)])
def test_matches_counts_of_every_phrase(spark, rows, monkeypatch, group, max_words, least, top):
    monkeypatch.setattr(collocations, "GROUP_SUFFIXES", group)
    docs = spark.createDataFrame(rows, "text string, lang string").selectExpr("*", "1 AS n", "'p' AS phrase").repartition(5)
    found = collocations.collocations(docs, max_words=max_words, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == brute(rows, max_words, least, 50, top)


def test_large_counts_are_exact(spark, monkeypatch):
    """Products of these counts pass 64 bits."""
    n = 3_000_000_007
    counted = [("en", "a", 4 * n), ("en", "b", 5 * n), ("en", "a b", n)]
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: spark.createDataFrame(counted, "lang string, phrase string, n long"))
    found = collocations.collocations(spark.createDataFrame([("", "en")], "text string, lang string")).collect()
    assert [(r.phrase, r.score) for r in found] == [("a b", 1_000_000 * n * n // (20 * n * n))]


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
