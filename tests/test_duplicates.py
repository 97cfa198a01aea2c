"""Papers submitted twice, against a comparison of all titles. Titles and names are made up for the test."""

from __future__ import annotations

import itertools
import random
import re

from paperlake.operators import duplicates

SCHEMA = "arxiv_id string, title string, authors array<string>"


def brute_force(rows):
    found = set()
    for (i, t, a), (j, u, b) in itertools.combinations(sorted(rows), 2):
        x, y = (set(re.findall(r"[^\W_]+", (s or "").lower())) for s in (t, u))
        if x and y and 5 * len(x & y) >= 4 * len(x | y):
            names = [{" ".join(sorted(n.lower().split())) for n in l or [] if n and n.strip()} for l in (a, b)]
            found.add((i, j, len(x & y) / len(x | y), len(names[0] & names[1])))
    return found


def test_all_similar_titles_are_found(spark):
    """Titles of 0 to 12 words from a few common and some rare ones, with near copies and one title in a third of the rows."""
    rng = random.Random(4)
    vocabulary = [f"c{i}" for i in range(8)] + [f"rare{i}" for i in range(60)]
    rows = []
    for i in range(250):
        title = rng.choices(vocabulary, k=rng.randint(0, 12))
        rows.append((f"p{i:03}", " ".join(title), rng.choices(["Ann Bell", "Bell ANN", "Carl Dorn", " ", None], k=2)))
        rng.shuffle(title)
        rows.append((f"q{i:03}", ", ".join(title[rng.randint(0, 2):]).upper(), ["Dorn Carl"]))
    rows += [(f"s{i:03}", "On the Method", None) for i in range(100)] + [("n1", None, None), ("n2", "?", []), ("n3", "?", [])]
    got = [tuple(r) for r in duplicates.duplicate_submissions(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)


def test_exactly_four_fifths_and_empty_tables(spark):
    rows = [("b", "One two three four five", ["A B"]), ("a", "four three two one", ["b a"]), ("c", "one two three", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in duplicates.duplicate_submissions(df).collect()] == [("a", "b", 0.8, 1)]
    assert duplicates.duplicate_submissions(df.limit(0)).count() == 0
