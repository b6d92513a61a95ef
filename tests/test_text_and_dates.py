"""Column functions: token cleaning, bylines, offset timestamps, window bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termtrends.functions.dates import iso_offset, shift_months, wall_clock
from termtrends.functions.text import clean_term, has_digit, split_tokens, strip_byline, trimmed
from termtrends.operators.counts import term_trials

CLEANING = [
    ("Mayor’s", "mayor"),
    ("Mayor's", "mayors"),
    ("MAYOR’S", "mayors"),
    ("O’shea", "ohea"),
    ("Let’s", "let"),
    ("Don’t", "dont"),
    ("U.S.", "us"),
    ("Cease-Fire", "ceasefire"),
    ("Café", "caf"),
    ("—", ""),
    ("a\nb", "ab"),
    ("null", "null"),
    ("nan", "nan"),
]


def test_clean_term_cases(spark):
    df = spark.createDataFrame(CLEANING, "token string, expected string")
    got = df.select("expected", clean_term(F.col("token")).alias("term")).collect()
    assert all(r["term"] == r["expected"] for r in got), got


def test_tokens_with_digits_are_flagged(spark):
    df = spark.createDataFrame([("Covid-19",), ("$100",), ("Plan",)], "token string")
    got = [r[0] for r in df.select(has_digit(F.col("token"))).collect()]
    assert got == [True, True, False]


def test_split_on_single_space_only(spark):
    df = spark.createDataFrame([("a  b",), (" lead",), ("tab\there no break",)], "h string")
    got = [r[0] for r in df.select(split_tokens(F.col("h"))).collect()]
    assert got == [["a", "", "b"], ["", "lead"], ["tab\there", "no break"]]


@pytest.mark.parametrize(
    "byline, everywhere, prefix",
    [
        ("By Ada Lee", "Ada Lee", "Ada Lee"),
        ("Ada Lee", "Ada Lee", "Ada Lee"),
        ("By Ada By Lee", "Ada Lee", "Ada By Lee"),
        ("BY ADA LEE", "BY ADA LEE", "BY ADA LEE"),
        ("", "", ""),
        (None, None, None),
    ],
)
def test_bylines(spark, byline, everywhere, prefix):
    df = spark.createDataFrame([(byline,)], "b string")
    row = df.select(strip_byline(F.col("b")).alias("a"), strip_byline(F.col("b"), True).alias("p")).first()
    assert (row["a"], row["p"]) == (everywhere, prefix)


@pytest.mark.parametrize(
    "text, wall, iso",
    [
        ("2022-09-01T00:25:54+0000", dt.datetime(2022, 9, 1, 0, 25, 54), "2022-09-01T00:25:54+00:00"),
        ("2022-09-01T23:25:54-0500", dt.datetime(2022, 9, 1, 23, 25, 54), "2022-09-01T23:25:54-05:00"),
        ("2022-09-01T23:25:54-04:00", dt.datetime(2022, 9, 1, 23, 25, 54), "2022-09-01T23:25:54-04:00"),
        ("2025-03-22T10:16:42Z", dt.datetime(2025, 3, 22, 10, 16, 42), "2025-03-22T10:16:42+00:00"),
        ("2022-09-01T23:25:54", None, None),
        ("invalid-date", None, None),
        ("2025/02/30 10:00", None, None),
        ("2024-02-30T10:00:00+0000", None, None),
        ("2024-02-29T24:00:00+0000", None, None),
        ("2024-02-29T23:59:60+0000", None, None),
        ("2024-02-29T23:59:59+0000 extra", None, None),
        (" 2024-02-29T23:59:59+0000", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_offset_timestamps_in_any_session_zone(spark, text, wall, iso):
    df = spark.createDataFrame([(text,)], "s string")
    for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        ts = wall_clock(F.col("s"))
        row = df.select(ts.alias("ts"), F.when(ts.isNotNull(), iso_offset(F.col("s"))).alias("iso")).first()
        assert (row["ts"], row["iso"]) == (wall, iso)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trim_keeps_inner_white_space(spark):
    df = spark.createDataFrame([("ours\t",), (" whom ",), ("a b",), (" \t ",)], "w string")
    assert [r[0] for r in df.select(trimmed(F.col("w"))).collect()] == ["ours", "whom", "a b", ""]


def test_month_shift_clamps_to_month_end(spark):
    assert shift_months(dt.date(2024, 8, 31), -6) == dt.date(2024, 2, 29)
    assert shift_months(dt.date(2025, 1, 1), -6) == dt.date(2024, 7, 1)
    row = spark.sql("SELECT add_months(DATE'2024-08-31', -6) AS d").first()
    assert row["d"] == dt.date(2024, 2, 29)


def test_token_filters_and_cleaning_steps(spark):
    from termtrends.functions.text import lowercase_terms, strip_possessives, strip_specials
    from termtrends.operators.terms import drop_missing_tokens, drop_numeric_tokens

    tokens = spark.createDataFrame([(None,), ("",), ("Covid-19",), ("Mayor’s",)], "token string")
    assert drop_missing_tokens(tokens).count() == 3
    assert drop_missing_tokens(tokens, drop_empty=True).count() == 2
    assert [r[0] for r in drop_numeric_tokens(drop_missing_tokens(tokens)).collect()] == ["", "Mayor’s"]
    row = tokens.where("token = 'Mayor’s'").select(
        strip_possessives(F.col("token")).alias("a"), strip_specials(F.col("token")).alias("b"),
        lowercase_terms(F.col("token")).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("Mayor", "Mayors", "mayor’s")


def test_nothing_may_follow_a_time(spark):
    times = ["2024-09-01T23:25:54Z", "2024-09-01T23:25:54Z\n", "2024-09-01T23:25:54+0000\n", " 2024-09-01T23:25:54Z"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(wall_clock(F.col("t")).isNotNull())
    assert [r[0] for r in df.collect()] == [True, False, False, False]


def test_trials_of_days_before_1970_ignore_undated_rows(spark):
    counts = [("P", dt.date(1965, 5, 1), "storm", 0, 2)] + [("P", None, f"w{i}", 0, 6) for i in range(5000)]
    df = spark.createDataFrame(counts, "publication string, publication_date date, headline_term string, stop_word int, frequency long")
    assert [(r["headline_term"], r["trials"]) for r in term_trials(df).collect()] == [("storm", 2)]
