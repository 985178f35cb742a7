"""Songs, albums and catalog changes against step-by-step versions, over made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from setlist import schemas
from setlist.functions.text import song_key
from setlist.jobs import catalog as jobs
from setlist.plans import albums, changes, songs

DAY = lambda n: dt.datetime(2025, 5, 1) + dt.timedelta(days=n)


@pytest.mark.parametrize("one, other, same", [
    ("Stay", "Stay (With Me)", False), ("Home", "Home (Where We Live)", False), ("Stay", "stay  (with Ann Lee)", True),
    ("Home", "Home - Live at Hall 5", True), ("Home", "HOME [2011 Remaster]", True), ("Home", "Home (Japanese Ver.)", True),
    ("Home", "Home (feat. Bo) - Remix", True), ("Home", "Home - Part Two", False), ("Home", "Home (Slowed + Reverb)", True),
    ("Home", "Home - Live - 2020 Mix", True), ("Home", "Home (Discover)", False),
])
def test_song_keys(spark, one, other, same):
    row = spark.range(1).select(song_key(F.lit(one)).alias("a"), song_key(F.lit(other)).alias("b")).first()
    assert (row.a == row.b) == same


def raw_rows(spark, rows):
    """Catalog rows with the given columns and nulls elsewhere."""
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.RAW_COLUMNS) for r in rows], schemas.TRACKS_RAW)


def test_every_track_is_in_one_song(spark):
    rng = random.Random(4)
    rows = [{
        "track_id": f"t{i:03}", "isrc": rng.choice([None, "", f"c{rng.randrange(70)}"]), "artist_id": rng.choice(["a", "b", None]),
        "artist": f"n{i}", "track_name": rng.choice([None, "  ", f"Song{rng.randrange(90)}", f"song{rng.randrange(90)} (Live)"]),
        "popularity": rng.choice([None, 1, 2, 3]), "release_year": rng.choice([None, 2011, 2012]),
    } for i in range(150)]
    rows += [{"track_id": f"x{i:03}", "isrc": f"x{i // 2}", "artist_id": "x", "track_name": f"X{(i + 1) // 2}"} for i in range(60)]  # one long chain
    key = lambda r: (r.get("track_name") or "").lower().replace("(live)", "").strip()
    song = {r["track_id"]: r["track_id"] for r in rows}
    while True:
        before = dict(song)
        for a in rows:
            for b in rows:
                if (a["isrc"] and a["isrc"] == b["isrc"]) or (key(a) and a["artist_id"] and (key(a), a["artist_id"]) == (key(b), b["artist_id"])):
                    song[a["track_id"]] = min(song[a["track_id"]], song[b["track_id"]])
        if song == before:
            break
    raw = raw_rows(spark, rows).repartition(4)
    found = songs.song_membership(raw).checkpoint()
    assert sorted(map(tuple, found.collect())) == sorted(song.items())
    for r in songs.song_catalog(raw, found).collect():
        mine = [x for x in rows if song[x["track_id"]] == r.song_id]
        lead = min(mine, key=lambda x: (-(x.get("popularity") or 0), x["track_id"]))
        years = [x["release_year"] for x in mine if x.get("release_year")]
        assert (r.tracks, r.artists) == (len(mine), len({x["artist_id"] for x in mine} - {None}))
        assert (r.lead_track_id, r.track_name, r.popularity) == (lead["track_id"], lead["track_name"], lead.get("popularity"))
        assert r.first_year == min(years, default=None)


def test_albums_are_settled(spark):
    rng = random.Random(6)
    texts = [None, "", "2020", "2021", "2020-05", "2020-05-03", "2020-05-04", "2020-13", "0000-xx"]
    row = lambda: (rng.choice([None, "", *"abcdefghijkl"]), DAY(rng.randrange(4)), rng.choice([None, "A", "B"]), rng.choice([None, "album", "single"]), rng.choice(texts))
    listed = [(*row(), rng.choice([None, 1, 2]), rng.choice("xyz")) for _ in range(40)]
    detailed = [row() for _ in range(30)]
    facts = "album_id string, fetched_at timestamp, album_name string, album_type string, release_date string"
    tables = [spark.createDataFrame(rows * 2, schema).repartition(3) for rows, schema in ((listed, facts + ", total_tracks long, artist_id string"), (detailed, facts))]
    got = {r.album_id: r for r in albums.album_catalog(*tables).collect()}
    every = [r[:5] for r in listed] + detailed
    assert got.keys() == {r[0] for r in every if r[0]}
    precision = {4: "year", 7: "month", 10: "day"}
    latest = lambda pairs: min(((-at.timestamp(), v) for at, v in pairs if v is not None), default=(0, None))[1]
    for album, r in got.items():
        mine = [x for x in every if x[0] == album]
        valid = [(x[1], x[4]) for x in mine if x[4] and x[4] not in ("2020-13", "0000-xx")]
        date = min(((-len(d), -at.timestamp(), d) for at, d in valid), default=(0, 0, None))[2]
        assert (r.release_date, r.precision) == (date, date and precision[len(date)])
        assert r.date_conflict == any(not date.startswith(d) for _, d in valid)
        assert (r.album_name, r.album_type) == (latest((x[1], x[2]) for x in mine), latest((x[1], x[3]) for x in mine))
        pages = [x for x in listed if x[0] == album]
        assert r.total_tracks == max(((x[1], x[5]) for x in pages if x[5]), default=(0, None))[1]
        assert r.artists == len({x[6] for x in pages})


def test_changes_turn_the_old_catalog_into_the_new(spark):
    rng = random.Random(7)
    state = lambda: {i: {"track_id": f"t{i}", "popularity": rng.choice([None, 1, 2]), "track_name": rng.choice([None, "a", "A"])} for i in rng.sample(range(60), 40)}
    old, new = state(), state()
    feed = changes.catalog_changes(*(raw_rows(spark, list(s.values())) for s in (old, new))).collect()
    result = {f"t{i}": (r["popularity"], r["track_name"]) for i, r in old.items()}
    for r in feed:
        if r.change == "removed":
            del result[r.track_id]
            continue
        before = result.get(r.track_id)
        assert (before is None) == (r.change == "added")
        after = (r.popularity, r.track_name)
        assert r.changed_columns == ([] if before is None else [n for n, a, b in zip(("popularity", "track_name"), before, after) if a != b])
        assert r.change == "added" or r.changed_columns
        result[r.track_id] = after
    assert result == {f"t{i}": (r["popularity"], r["track_name"]) for i, r in new.items()}


def test_feed_takes_the_latest_details(spark, scratch):
    track = lambda i, popularity: (i, "Song", popularity, 60000, None, 1, 1, (None,), ("b", "B", "album", "2020"))
    tables = {
        "roster": ([("r", "Ro", 0)], schemas.ROSTER),
        "album_pages": ([("r", "KR", 0, DAY(0), [("b", "B", "2020", "album", "album", 4)])], schemas.ALBUM_PAGES),
        "album_track_pages": ([("b", "r", 0, DAY(0), [(f"t{i}", "Song", 1, i) for i in range(1, 5)])], schemas.ALBUM_TRACK_PAGES),
        "track_details": ([
            (1, "r", DAY(0), [track("t1", 1), track("t2", 1), track("t3", 5)]), (2, "r", DAY(20), [track("t1", 9), track("t2", 1)]),
            (3, "r", DAY(21), [track("t4", 2), track("t1", 8)]), (4, "r", DAY(2), [track("t3", 6)]),
        ], schemas.TRACK_DETAILS),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows if name == "roster" else rows * 2, schema).write.parquet(f"{scratch}/{name}.parquet")
    feed = lambda since: {(r.change, r.track_id, r.popularity, *r.changed_columns) for r in jobs.catalog_change_feed(spark, scratch, since).collect()}
    assert feed("2025-05-16T00:00:00Z") == {("changed", "t1", 8, "popularity", "staying_index"), ("added", "t4", 2)}
    assert feed("2025-05-02T00:00:00Z") == {("changed", "t1", 8, "popularity", "staying_index"), ("changed", "t3", 6, "popularity", "staying_index"), ("added", "t4", 2)}
    assert feed("2026-01-01T00:00:00Z") == set()
