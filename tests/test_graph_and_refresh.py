"""Collaboration components against a brute-force search, and the incremental refresh."""

import datetime as dt
from setlist import schemas, workspace
from setlist.jobs import catalog as catalog_job
from setlist.jobs import refresh
from setlist.operators.graph import connected_components
from setlist.plans import crawl, incremental


def brute_components(artists, albums_by_artist):
    """Breadth-first search over artists sharing an album."""
    comp = {}
    for a in artists:
        if a in comp:
            continue
        seen, todo = {a}, [a]
        while todo:
            x = todo.pop()
            for y in artists:
                if y not in seen and albums_by_artist.get(x, set()) & albums_by_artist.get(y, set()):
                    seen.add(y)
                    todo.append(y)
        for x in seen:
            comp[x] = seen
    return comp


def item(album_id):
    return (album_id, "n", "2020", "album", "album", 10)


def test_components_match_brute_force(spark):
    # Made-up roster and listings: a chain a-b-c through two albums, d alone, and an outside artist z.
    roster = spark.createDataFrame(
        [("a", "A", 3), ("b", "B", 1), ("c", "C", 2), ("d", "D", 0), ("e", "E", 4)], schemas.ROSTER
    )
    t = dt.datetime(2025, 5, 1)
    pages = spark.createDataFrame(
        [
            ("a", "KR", 0, t, [item("x1")]),
            ("b", "KR", 0, t, [item("x1"), item("x2")]),
            ("c", "KR", 0, t, [item("x2")]),
            ("d", "KR", 0, t, [item("x3")]),
            ("e", "JP", 0, t, [item("x3")]),
            ("z", "KR", 0, t, [item("x3"), item("x4")]),
            ("e", "KR", 0, t, [item("x4"), None]),
        ],
        schemas.ALBUM_PAGES,
    )
    got = {r.artist_id: (r.component, r.component_size) for r in crawl.artist_collaboration_components(roster, pages).collect()}
    pos = {"a": 3, "b": 1, "c": 2, "d": 0, "e": 4}
    albums = {"a": {"x1"}, "b": {"x1", "x2"}, "c": {"x2"}, "d": {"x3"}, "e": {"x4"}}
    for artist, members in brute_components(list(pos), albums).items():
        head = min(members, key=pos.get)
        assert got[artist] == (head, len(members))


def write_tables(spark, root, roster, pages, track_pages, details):
    for name, rows, schema in [
        ("roster", roster, schemas.ROSTER), ("album_pages", pages, schemas.ALBUM_PAGES),
        ("album_track_pages", track_pages, schemas.ALBUM_TRACK_PAGES), ("track_details", details, schemas.TRACK_DETAILS),
    ]:
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def track(track_id, name, album_id, date="2020-01-01", popularity=50):
    return (track_id, name, popularity, 200000, False, 1, 1, ("ISRC1",), (album_id, "n", "album", date))


def test_refresh_replaces_a_winner_that_changes(spark, scratch):
    # Made-up crawl: artist A lists album X before the cutoff; artist B (earlier in the
    # roster) lists album Y with the same track after it, and a lower batch number
    # re-fetches the track with a new title.
    early, late = dt.datetime(2025, 5, 10), dt.datetime(2025, 5, 20)
    tables = f"{scratch}/tables"
    write_tables(
        spark, tables,
        roster=[("A", "Artist A", 1), ("B", "Artist B", 0)],
        pages=[("A", "KR", 0, early, [item("X")]), ("A", "KR", 1, early, []), ("B", "KR", 0, late, [item("Y")])],
        track_pages=[("X", "A", 0, early, [("T", "t", 1, 1), ("U", "u", 1, 2)]), ("Y", "B", 0, late, [("T", "t", 1, 1)])],
        details=[(5, "A", early, [track("T", "old", "X"), track("U", "u", "X")]), (3, "B", late, [track("T", "new", "Y")])],
    )
    root = f"{scratch}/refresh"
    first = {r.track_id: r for r in refresh.first_build(spark, tables, root, cutoff="2025-05-15T00:00:00Z").collect()}
    assert first["T"].artist == "Artist A" and first["T"].track_name == "old"
    resumed = refresh.resume(spark, tables, root).collect()
    by_id = {r.track_id: r for r in resumed}
    assert len(resumed) == 2
    assert by_id["T"].artist == "Artist B" and by_id["T"].track_name == "new" and by_id["T"].album_id == "Y"
    assert by_id["U"].artist == "Artist A"
    full = {r.track_id: tuple(r) for r in catalog_job.build_raw_catalog(spark, tables).collect()}
    assert full == {k: tuple(v) for k, v in by_id.items()}


def test_refresh_takes_late_responses_and_new_artists(spark, scratch):
    # Made-up crawl: a track page and its details arrive after the refresh, fetched before the cutoff.
    early = dt.datetime(2025, 5, 10)
    tables, root = f"{scratch}/tables", f"{scratch}/refresh"
    write_tables(
        spark, tables, roster=[("A", "Artist A", 1)],
        pages=[("A", "KR", 0, early, [item("X")]), ("B", "KR", 0, early, [item("Y")])],
        track_pages=[("X", "A", 0, early, [("T", "t", 1, 1)])], details=[(5, "A", early, [track("T", "t", "X")])],
    )
    refresh.first_build(spark, tables, root, cutoff="2025-05-15T00:00:00Z")
    late = [("album_track_pages", ("Y", "B", 0, early, [("V", "v", 1, 1)])), ("album_track_pages", ("X", "A", 1, early, [("U", "u", 1, 2)])),
            ("track_details", (6, "B", early, [track("U", "u", "X"), track("V", "v", "Y")]))]
    for name, row in late:
        spark.createDataFrame([row], schemas.TABLES[name]).write.mode("append").parquet(f"{tables}/{name}.parquet")
    full = lambda: sorted(map(tuple, catalog_job.build_raw_catalog(spark, tables).collect()))
    resumed = sorted(map(tuple, refresh.resume(spark, tables, root).collect()))
    assert len(resumed) == 2 and resumed == full()
    spark.createDataFrame([("B", "Artist B", 0)], schemas.ROSTER).write.mode("append").parquet(f"{tables}/roster.parquet")
    resumed = sorted(map(tuple, refresh.resume(spark, tables, root).collect()))
    assert len(resumed) == 3 and resumed == full()
    assert sorted(map(tuple, refresh.resume(spark, tables, root).collect())) == resumed


def test_refresh_shuffles_no_saved_rows(spark, scratch):
    # Made-up crawl: a track's first details are fetched again after the first build.
    early, late = dt.datetime(2025, 5, 10), dt.datetime(2025, 5, 20)
    tables, root = f"{scratch}/tables", f"{scratch}/refresh's"
    write_tables(
        spark, tables, roster=[("A", "Artist A", 1), ("B", "Artist B", 0)],
        pages=[("A", "KR", 0, early, [item("X")]), ("B", "KR", 0, late, [item("X")])],
        track_pages=[("X", "A", 0, early, [(f"T{i}", "t", 1, i) for i in range(50)]), ("X", "B", 0, late, [("U", "u", 1, 1)])],
        details=[(5, "A", early, [track(f"T{i}", "old", "X") for i in range(50)]), (3, "B", late, [track("T7", "new", "X"), track("U", "u", "X")])],
    )
    first = refresh.first_build(spark, tables, root, cutoff="2025-05-15T00:00:00Z")
    assert first.exceptAll(refresh.first_build(spark, tables, f"{root}-2", cutoff="2025-05-15T00:00:00Z")).isEmpty()
    parts, usual = workspace.cluster_count(spark), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "5")  # a later session may deal rows into other parts
    try:
        resumed = sorted(map(tuple, refresh.resume(spark, tables, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert len(resumed) == 51 and resumed == sorted(map(tuple, catalog_job.build_raw_catalog(spark, tables).collect()))
    saved = incremental.CatalogState(*[
        workspace.read_clustered(spark, f"{root}/state/{name}", spark.read.parquet(f"{root}/state/{name}").schema, key, parts)
        for name, key in incremental.CatalogState.KEYS.items()
    ])
    for name, rows in incremental.merge_state(saved).tables().items():
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString(), name
        assert rows.count() == {"albums": 2, "entries": 51, "details": 51}[name]
    assert saved.details.count() == 52  # the refresh added its two records and wrote no others again


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (5, 5), (None, 3)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, 901: 900}
