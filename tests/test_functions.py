"""Hand-written cases for the scalar functions: dates, measures and title rules."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from setlist.functions import dates, metrics, text


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_release_year_takes_digits_before_first_dash(spark):
    cases = {
        "2010-01-01": 2010, "2025-12-31": 2025, "2020": 2020, "2020-05": 2020, "2020-13-99": 2020,
        "0000": 0, "2026-01-01": 2026, "2020/01": None, "unknown": None, "": None, None: None,
        "2020.05.03": None, " 2020": None, "٢٠٢٠": None, "2020\n": None,
    }
    df = one_column(spark, list(cases)).select("v", dates.release_year("v").alias("y"))
    assert {r.v: r.y for r in df.collect()} == cases


def test_year_range_is_inclusive_and_drops_unparsable(spark):
    kept = ["2010-01-01", "2025-12-31", "2020", "2020-05", "2020-13-99"]
    dropped = ["2009-12-31", "2026-01-01", "2020/01", "unknown", "", None]
    df = one_column(spark, kept + dropped).filter(dates.in_year_range("v"))
    assert sorted(r.v for r in df.collect()) == sorted(kept)


def test_quarter_needs_a_real_month(spark):
    cases = {"2020-01-05": 1, "2020-03": 1, "2020-04-01": 2, "2020-12": 4, "2020": None, "2020-13-99": None,
             "2020-00-01": None, "2020-xx": None}
    df = one_column(spark, list(cases)).select("v", dates.quarter("v").alias("q"))
    assert {r.v: r.q for r in df.collect()} == cases


def test_date_precision_accepts_only_valid_forms(spark):
    cases = {"2020": "year", "2020-05": "month", "2020-05-17": "day", "2020-02-29": "day", "2021-02-29": None,
             "2020-02-30": None, "2020-13-99": None, "2020/01": None, "": None, "unknown": None, "2020-5-1": None,
             " 2020": None, "2020-13": None}
    df = one_column(spark, list(cases)).select("v", dates.date_precision("v").alias("p"))
    assert {r.v: r.p for r in df.collect()} == cases


@pytest.mark.parametrize(
    "year,popularity,duration,age,minutes,index",
    [
        (2025, 80, 180000, 0, 3.0, 80.0),
        (2018, 60, 210000, 7, 3.5, 7.5),
        (2020, None, None, 5, 0.0, 0.0),
        (2026, 50, 90000, -1, 1.5, None),
    ],
)
def test_derived_measures(spark, year, popularity, duration, age, minutes, index):
    df = spark.createDataFrame([(year, popularity, duration)], "y long, p long, d long")
    a = metrics.song_age_years("y", 2025)
    row = df.select(
        a.alias("age"), metrics.duration_min("d").alias("m"), metrics.staying_index("p", a).alias("s")
    ).first()
    assert (row.age, row.m, row.s) == (age, minutes, index)


def test_minutes_keep_missing_durations_missing(spark):
    df = spark.createDataFrame([(None,), (120000,)], "d long")
    assert [r.m for r in df.select(metrics.minutes("d").alias("m")).collect()] == [None, 2.0]


@pytest.mark.parametrize(
    "title,variant",
    [
        ("Paper Moon", False), ("종이달", False), (None, False),
        ("Paper Moon - REMIX", True), ("Moon JP Ver", True),
        ("Alive", True), ("Instinct", True), ("Credit", True), ("Discover", True),
        ("Forever More", True), ("Universe", True), ("Moon (English Ver)", True),
        ("Forever", False), ("Night Driver", False), ("Moon English Ver", False),
        ("Moon RE:WORKS", False), ("Moon - Sped Up", False), ("RE:WORKED", False),
        ("ÀLIVE", True), ("ſover x", True),  # non-ASCII case folding: "ſ" folds to "s"
        ("ver\n", False), ("ver\rx", True),  # "." is any character but a line feed
    ],
)
def test_variant_rule(spark, title, variant):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(text.is_variant("t").alias("x")).first().x is variant


def test_variant_word_mode_escapes_keywords(spark):
    df = spark.createDataFrame([("Forever More",), ("Universe",), ("Moon (Live)",), ("Alive",)], "t string")
    got = {r.t: r.x for r in df.select("t", text.is_variant("t", mode="word").alias("x")).collect()}
    assert got == {"Forever More": False, "Universe": False, "Moon (Live)": True, "Alive": False}


@pytest.mark.parametrize(
    "title,collab",
    [
        ("Dance With You", False), ("Moon (with Guest)", True), ("Moon [With  Guest]", True),
        ("Moon ft. Guest", True), ("feat. Guest", True), ("Moon (feat. Guest)", True),
        ("Left.", False), ("Craft. Work", False), ("Moon_ft. x", False), ("Moon (without)", False),
        (None, None),
    ],
)
def test_collab_rule(spark, title, collab):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(text.is_collab("t").alias("x")).first().x is collab


def test_normalize_title(spark):
    # Decomposed Hangul (NFD) composes; case folds fully; white space collapses.
    nfd = unicodedata.normalize("NFD", "\uD55C")  # three jamo, made up for the test
    df = spark.createDataFrame([(nfd,), ("  Straße  Mix ",), ("A \tB",), (None,)], "t string")
    got = [r.n for r in df.select(text.normalize_title("t").alias("n")).collect()]
    assert got == ["한", "strasse mix", "a b", None]


def test_song_key_drops_tags_and_credits(spark):
    titles = ["Dynamite", "Dynamite (feat. X)", "DYNAMITE - Remix", "Dynamite [Japanese Ver.]", "dynamite!"]
    df = spark.createDataFrame([(t,) for t in titles], "t string")
    assert {r.k for r in df.select(text.song_key(F.col("t")).alias("k")).collect()} == {"dynamite"}


def test_coerce_types_flags_bad_text(spark):
    from pyspark.sql import types as T

    from setlist.operators.coerce import coerce_types

    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("b", T.BooleanType()),
                           T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([("12", "True", "1.5"), ("1x", "maybe", None), (None, "false", "nan?")], "n string, b string, x string")
    got = [tuple(r) for r in coerce_types(df, schema).collect()]
    assert got == [(12, True, 1.5, []), (None, None, None, ["n", "b"]), (None, False, None, ["x"])]
