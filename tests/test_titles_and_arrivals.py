"""Queries without reference SQL, checked against brute-force Python over the same rows."""

import collections
import unicodedata

import pyarrow.parquet as pq

from compare import scale_dir
from setlist.functions.text import normalize_title_text, song_key
from setlist.jobs import crawl, inputs


def test_title_case_collisions_brute_force(spark, data_root):
    d = scale_dir("sf0.01")
    titles = [r.track_name for r in inputs.clean_catalog(spark, d).select("track_name").collect() if r.track_name is not None]
    groups = collections.defaultdict(set)
    for t in titles:
        groups[" ".join(unicodedata.normalize("NFC", t).casefold().split())].add(t)
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r.norm_title: (r.titles, r.variants) for r in crawl.title_case_collisions(spark, d).collect()}
    assert got == {k: (len(v), v) for k, v in want.items()}


def test_normalize_title_matches_python(spark):
    # Made-up titles exercising NFD Hangul, sharp s, Greek final sigma and odd spaces.
    samples = ["  Ｍix  ", unicodedata.normalize("NFD", "사랑 해"), "STRASSE straße", "ΣΊΣΥΦΟΣ", "a　b", ""]
    df = spark.createDataFrame([(s,) for s in samples], "t string")
    from setlist.functions.text import normalize_title

    got = [r.n for r in df.select(normalize_title("t").alias("n")).collect()]
    assert got == [normalize_title_text(s) for s in samples]


def test_title_similarity_groups_are_exact_song_key_classes(spark, data_root):
    d = scale_dir("sf0.01")
    out = crawl.title_similarity_variants(spark, d).collect()
    assert out, "the catalog has variants such as remixes of the same song"
    for r in out:
        assert r.titles == len(r.variants) >= 2
        assert r.variants == sorted(set(r.variants))
    keys = collections.Counter((r.artist_id, r.song_key) for r in out)
    assert max(keys.values()) == 1


def test_song_keys_of_written_pairs(spark):
    # Made-up titles: each line names one song in several ways.
    same = [
        ("Dynamite", "DYNAMITE (feat. X)", "Dynamite - Remix", "dynamite [Japanese Ver.]"),
        ("(Intro)", "[Intro]", "Intro"),
        ("Prologue - Love",), ("Prologue - War",), ("Prologue",), ("Spring (Day)",), ("Spring",), ("Oliver - Twist",),
    ]
    rows = spark.createDataFrame([(i, t) for i, titles in enumerate(same) for t in titles], "song int, t string")
    keys = collections.defaultdict(set)
    for row in rows.select("song", song_key(rows.t).alias("k")).collect():
        keys[row.song].add(row.k)
    assert [len(k) for k in keys.values()] == [1] * len(same)
    assert len(set.union(*keys.values())) == len(same)
