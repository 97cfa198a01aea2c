"""Edge cases of the per-record expressions, on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paperlake.functions import dates, flags, text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"c {dtype}")


def test_rfc2822_dates(spark):
    values = [
        "Mon, 3 Jan 2022 19:18:42 GMT",
        "Mon, 31 Jan 2022 23:30:00 -0500",
        "Wed, 30 Feb 2022 10:00:00 GMT",
        "junk",
        None,
        "Tue, 4 Jan 2022 25:00:00 GMT",
        "Sun, 6 Apr 2025 02:17:56 +0100",
    ]
    got = [r[0] for r in one_col(spark, values).select(dates.rfc2822_to_iso("c")).collect()]
    assert got == [
        "2022-01-03T19:18:42+00:00",
        "2022-01-31T23:30:00-05:00",
        None,
        None,
        None,
        None,
        "2025-04-06T02:17:56+01:00",
    ]


def test_period_is_wall_clock_month(spark):
    df = one_col(spark, ["2022-01-31T23:30:00-05:00"])
    assert df.select(dates.period_of("c")).first()[0] == 202201


def test_clean_text_keeps_inner_runs(spark):
    values = [" Deep\n  Nets\t", None, " x ", "a\u001fb "]
    got = [r[0] for r in one_col(spark, values).select(text.clean_text("c")).collect()]
    assert got == ["Deep   Nets", "", "x", "a\u001fb"]


def test_category_tokens(spark):
    values = [" cs.CV  cs.LG ", "cs.LG cs.CV", "", None, "cs.cv"]
    df = one_col(spark, values).select(text.category_tokens("c").alias("t"))
    got = [(r.t, r.p) for r in df.select("t", text.primary_category("t").alias("p")).collect()]
    assert got == [(["cs.CV", "cs.LG"], "cs.CV"), (["cs.LG", "cs.CV"], "cs.LG"), ([], None), ([], None), (["cs.cv"], "cs.cv")]


def test_flatten_authors(spark):
    df = spark.createDataFrame([([["Doe", "Jane", "Jr"], ["Team", "", ""], ["Solo"]],), (None,)], "c array<array<string>>")
    got = [r[0] for r in df.select(text.flatten_authors("c")).collect()]
    assert got == [["Doe Jane", "Team", "Solo"], []]


def test_time_keys(spark):
    df = one_col(spark, ["2024-01-15T06:00:00.983335847Z", None, "garbage"])
    got = [(r.m, r.k) for r in df.select(dates.minute_key("c").alias("m"), dates.month_key("c").alias("k")).collect()]
    assert got == [("202401150600", 202401), (None, None), (None, None)]


def test_has_code(spark):
    df = spark.createDataFrame(
        [(None, "see GitHub.com/x"), ("x.github.io", None), (None, None), ("code: GITHUB.COM/a", "")],
        "comment string, abstract string",
    )
    assert [r[0] for r in df.select(flags.has_code()).collect()] == [True, False, False, True]


def test_is_survey(spark):
    values = ["A Survey", "survey-based", "SURVEY: x", "Surveys", "survey_x", "ésurvey", None, "Multisurvey"]
    got = [r[0] for r in one_col(spark, values).select(flags.is_survey("c")).collect()]
    assert got == [True, True, True, False, False, False, False, False]


def test_is_published(spark):
    df = spark.createDataFrame([("", None), (None, None), (None, "J")], "doi string, journal_ref string")
    assert [r[0] for r in df.select(flags.is_published()).collect()] == [True, False, True]


def test_published_date_defaults_to_run_date(spark):
    df = spark.createDataFrame([(None,), ("",), ("2022-01-31T23:30:00-05:00",)], "p string")
    got = [r[0] for r in df.select(dates.published_date("p", "2026-11-20")).collect()]
    assert got == [dt.date(2026, 11, 20), dt.date(2026, 11, 20), dt.date(2022, 1, 31)]


def test_utc_midnight_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.date(2022, 3, 13),)], "d date")
        ts = df.select(F.unix_seconds(dates.utc_midnight("d"))).first()[0]
        assert ts == int(dt.datetime(2022, 3, 13, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_flatten_authors_given_name_first(spark):
    df = spark.createDataFrame([([["Doe", "Jane", "Jr"], ["Team", "", ""]],)], "c array<array<string>>")
    assert df.select(text.flatten_authors("c", given_name_first=True)).first()[0] == ["Jane Doe", "Team"]
