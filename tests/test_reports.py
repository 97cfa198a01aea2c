"""Reports with expected rows written by hand; the papers are made up for the tests."""

from __future__ import annotations

from paperlake.operators import reports


def test_code_repositories(spark):
    papers = [
        ("1", "Code: https://GitHub.com/Ab-c/Net.git.", "see github.com/ab-c/net/tree/main and GITHUB.COM/x/y_z.js..."),
        ("2", None, "github.com/a/.git github.com/a/... github.com//b github.com/only"),
        ("3", "github.com/a/b.git.git", None),
    ]
    found = reports.code_repositories(spark.createDataFrame(papers, "arxiv_id string, comment string, abstract string"))
    assert sorted(map(tuple, found.collect())) == [
        ("1", "ab-c/net", True, True),
        ("1", "x/y_z.js", False, True),
        ("3", "a/b.git", True, False),
    ]
