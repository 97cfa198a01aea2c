"""Search by words: skipped blocks, odd queries and ties."""

from __future__ import annotations

import random

from paperlake.operators import text_index

PAPERS = "arxiv_id string, title string, abstract string"
QUERIES = "query_id long, query_text string"


def test_blocks_without_a_chance_are_skipped(spark, monkeypatch):
    """A rare word in 40 of 4,000 papers: few of the other blocks can hold a better paper."""
    rng = random.Random(1)
    common = [f"w{i}" for i in range(20)]
    rows = [(f"p{i:04}", "Rare" if 1000 <= i < 1040 else None, " ".join(rng.choices(common, k=30))) for i in range(4000)]
    papers = spark.createDataFrame(rows, PAPERS).coalesce(1)
    queries = spark.createDataFrame([(1, "rare w1 W1, w2")], QUERIES)
    index = text_index.build_index(papers)
    seen, promising = [], text_index.promising_blocks

    def counted(bounds, found, k):
        left = promising(bounds, found, k)
        seen.append((bounds.count(), left.count()))
        return left

    monkeypatch.setattr(text_index, "promising_blocks", counted)
    got = [tuple(r) for r in text_index.search(index, queries).collect()]
    blocks, opened = seen[0]
    assert blocks >= 60 and opened <= 5
    monkeypatch.setattr(text_index, "promising_blocks", lambda bounds, found, k: bounds)
    assert got == [tuple(r) for r in text_index.search(index, queries).collect()]
    assert len(got) == 10 and all("1000" <= r[2][1:] < "1040" for r in got)


def test_form_of_a_query_does_not_matter(spark):
    papers = spark.createDataFrame([("b", "Deep nets", None), ("a", "Deep nets", None), ("c", None, None), ("d", "ÉTÉ 42", "x")], PAPERS)
    queries = spark.createDataFrame([(1, "deep NETS"), (2, "nets, deep; deep!"), (3, None), (4, "?!"), (5, "été"), (6, "unknown")], QUERIES)
    rows = text_index.search(text_index.build_index(papers), queries).collect()
    found = {q: [(r["rank"], r.arxiv_id, r.score) for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == q] for q in range(1, 7)}
    assert found[1] == found[2] and [r[1] for r in found[1]] == ["a", "b"]
    assert [r[1] for r in found[5]] == ["d"]
    assert not found[3] and not found[4] and not found[6]
    assert text_index.search(text_index.build_index(papers.limit(0)), queries).count() == 0


def test_fused_ranks(spark):
    ranks = "query_id long, rank int, arxiv_id string"
    by_words = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "gone")], ranks)
    by_vector = spark.createDataFrame([(1, 1, "b"), (1, 4, "b"), (2, 2, "a")], ranks)
    papers = spark.createDataFrame([("a", "A", None), ("b", "B", "text"), ("c", "C", "")], PAPERS)
    rows = sorted(tuple(r) for r in text_index.fuse_ranks(by_words, by_vector, papers).collect())
    assert rows == [(1, 1, "b", 1 / 62 + 1 / 61, 2, 1, "B\ntext"), (1, 2, "a", 1 / 61, 1, None, "A\n"), (2, 1, "a", 1 / 62, None, 2, "A\n")]


def test_only_the_best_papers_leave_a_block(spark):
    """Two words that every paper has: most papers match, ten of each block at most are passed on."""
    rows = [(f"p{i:04}", "deep nets", "deep " * (i % 7)) for i in reversed(range(1000))]
    index = text_index.build_index(spark.createDataFrame(rows, PAPERS).coalesce(1))
    terms = text_index.query_words(spark.createDataFrame([(1, "deep nets"), (2, "nets")], QUERIES))
    held = [r.block for r in index.select("block").distinct().collect()]
    blocks = spark.createDataFrame([(q, b) for q in (1, 2) for b in held], "query_id long, block long")
    passed = text_index._scores(index, terms, blocks, 10)
    assert passed.groupBy("query_id").count().where("count > 160").count() == 0
    found = text_index.search(index, spark.createDataFrame([(2, "nets")], QUERIES)).orderBy("rank").collect()
    assert [r.arxiv_id for r in found] == [f"p{7 * i:04}" for i in range(10)]


def test_blocks_grow_with_the_papers(spark, monkeypatch):
    monkeypatch.setattr(text_index, "MAX_BLOCKS", 5)
    papers = spark.createDataFrame([(f"p{i:04}", "deep nets", None) for i in range(1000)], PAPERS).coalesce(1)
    assert text_index.build_index(papers).select("block").distinct().count() == 5
