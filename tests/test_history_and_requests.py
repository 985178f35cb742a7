"""Detail history and missing requests against step-by-step versions, over made-up responses."""

import datetime as dt
import random

from setlist import schemas
from setlist.plans import history, requests
from setlist.sources import responses

DAY = lambda n: dt.datetime(2025, 5, 1) + dt.timedelta(hours=6 * n)


def track(track_id, popularity, name="Song"):
    return (track_id, name, popularity, 1000, None, 1, 1, (None,), ("a", "A", "album", "2020"))


def test_any_past_state_can_be_looked_up(spark):
    rng = random.Random(1)
    batches = [
        (no, "x", DAY(rng.randrange(8)), [rng.choice([None, track("", 1), track(f"t{rng.randrange(4)}", rng.choice([1, 1, 2, None]))]) for _ in range(4)])
        for no in range(40)
    ]
    batches += batches[:5]
    details = responses.scan_track_details(spark.createDataFrame(batches, schemas.TRACK_DETAILS).repartition(4), drop_repeats=False)
    states = history.track_detail_history(details).checkpoint()
    lookups = [(f"t{i}", DAY(n / 2)) for i in range(5) for n in range(-1, 18)]
    found = history.details_at(spark.createDataFrame(lookups, "track_id string, at timestamp"), states).collect()
    assert len(found) == len(lookups)
    for r in found:
        past = [(fetched, no, at, t[2]) for no, _, fetched, tracks in batches for at, t in enumerate(tracks) if t and t[0] == r.track_id and fetched <= r["at"]]
        assert r.popularity_then == (max(past, key=lambda p: p[:3])[3] if past else None)
        assert (r.valid_from is None) == (not past)
    rows = states.orderBy("track_id", "valid_from").collect()
    for one, other in zip(rows, rows[1:]):
        if one.track_id == other.track_id:
            assert one.valid_to == other.valid_from and one.popularity != other.popularity
        else:
            assert one.valid_to is None


def test_pages_are_walked_to_the_first_gap(spark):
    rng = random.Random(2)
    pages = []
    for listing in range(60):
        end = rng.randrange(0, 12)
        for offset in range(end + 1):
            for _ in range(rng.choice([0, 1, 1, 2])):
                items = rng.choice([None, 1, 1, 2, 3]) if offset < end else rng.choice([0, None])
                pages.append((f"l{listing}", offset, DAY(rng.randrange(3)), None if items is None else ["x"] * items))
    pages += pages[:20]
    wanted = {f"l{i}" for i in range(5, 65)}  # some listings have no pages, and some pages are of other listings
    expected = {}
    for listing in wanted:
        offset = 0
        while True:
            here = [(fetched, len(items)) for name, at, fetched, items in pages if name == listing and at == offset and items is not None]
            if not here:
                expected[listing] = offset
                break
            items = max(here)[1]
            if not items:
                break
            offset += items
    saved = spark.createDataFrame(pages, "listing string, offset long, fetched_at timestamp, items array<string>").repartition(5)
    got = requests.missing_pages(spark.createDataFrame([(w,) for w in wanted], "id string"), saved).collect()
    assert {r.listing: r.page_offset for r in got} == expected
    assert len(got) == len(expected)


def test_missing_details_are_cut_into_requests(spark):
    ids = [(f"a{i % 3 % 2}", i % 3 % 2, f"t{i:03}", "b", i // 7, i % 7) for i in range(130)]
    ids += [("a9", 9, "t001", "b", 0, 0)]  # listed by a later artist too
    listed = spark.createDataFrame(ids, "artist_id string, roster_pos long, track_id string, album_id string, album_pos long, track_pos long")
    known = spark.createDataFrame([(f"t{i:03}",) for i in range(0, 130, 10)] + [("",), (None,)], "track_id string")
    got = requests.missing_details(listed.repartition(4), known, per_request=20).collect()
    for artist in ("a0", "a1"):
        mine = [r for r in sorted(got, key=lambda r: r.page_offset) if r.artist_id == artist]
        assert [r.page_offset for r in mine] == list(range(0, 20 * len(mine), 20))
        assert all(len(r.track_ids) == 20 for r in mine[:-1])
        assert [t for r in mine for t in r.track_ids] == [t for a, _, t, *_ in ids if a == artist and int(t[1:]) % 10]
    assert {r.artist_id for r in got} == {"a0", "a1"}
