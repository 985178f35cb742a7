"""Analyses over small made-up catalogs, with the expected rows written by hand."""

import pytest

from setlist import schemas
from setlist.plans import analyses


@pytest.fixture()
def clean(spark):
    # artist, title, popularity, minutes, explicit, age; everything else is null.
    rows = [
        ("A", "one", 10, 2, True, 1), ("A", "two (feat. X)", 20, 4, False, 2), ("A", "three", 60, 4, None, 3),
        ("B", "four", 50, None, None, 5), ("B", "five", None, 3, True, 5), ("C", None, 90, 3, False, 0),
    ]
    names = ["artist", "track_name", "popularity", "minutes", "explicit", "song_age_years"]
    found = [dict(zip(names, row)) for row in rows]
    return spark.createDataFrame(
        [tuple(60000 * r["minutes"] if c == "duration_ms" and r["minutes"] else r.get(c) for c in schemas.TRACKS.names) for r in found],
        schemas.TRACKS,
    )


def test_generations(spark, clean):
    roster = spark.createDataFrame([("a", "A", 0), ("b", "B", 1), ("c", "C", 2)], schemas.ROSTER)
    attrs = spark.createDataFrame([("a", 3, None), ("b", 3, None)], "artist_id string, generation long, gender string")
    got = {r.generation: tuple(r)[1:] for r in analyses.generation_comparison(clean, roster, attrs).collect()}
    assert got == {3: (5, 2, 2 / 3, 0.2, 35.0, 17.5, 35.0, 52.5), None: (1, 1, 0.0, None, 90.0, 90.0, 90.0, 90.0)}


def test_residuals_of_an_artist(clean):
    got = {r.track_name: (r.fitted, r.residual) for r in analyses.artist_popularity_residuals(clean).collect()}
    assert got["four"] == (None, None) and got[None] == (None, None) and "five" not in got
    assert got["one"] == pytest.approx((5, 5)) and got["two (feat. X)"] == pytest.approx((30, -10))
    assert got["three"] == pytest.approx((55, 5))


def test_hits(clean):
    # Popularity 10, 20, 50, 60, 90: the 90th percentile lies 0.6 of the way from 60 to 90.
    assert tuple(analyses.hit_tracks(clean).first()) == pytest.approx((78.0, 1, 5, 6))


def test_duration_boxes(clean):
    rows = {r.artist: r.asDict() for r in analyses.duration_box_stats(clean).collect()}
    assert [rows["A"][c] for c in ("q1", "median", "q3")] == [180000, 240000, 240000]
    assert rows["B"]["median"] == 180000
