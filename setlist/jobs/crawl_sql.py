"""Reference SQL (DuckDB dialect) for the crawl-health and catalog-quality jobs."""

from __future__ import annotations

from setlist.jobs.catalog_sql import (
    _DATE_TEXTS,
    ALBUM_ITEMS,
    DEDUP_ALBUMS,
    DEDUP_ARTIST_TRACK_IDS,
    DETAIL_ENTRIES,
    DETAIL_LOOKUP,
    FILTER_VALID_TRACK_ID,
    JOIN_ALBUM_TRACKS,
    NON_VARIANT_ROWS,
    VARIANT_REGEX,
    with_catalogs,
    year_of,
)

CRAWL_COVERAGE_REPORT = with_catalogs(f"""
, listed AS (SELECT artist_id, count(DISTINCT album_id) AS n FROM ({ALBUM_ITEMS}) WHERE market = 'KR' GROUP BY 1),
kept AS (SELECT artist_id, count(DISTINCT album_id) AS n FROM ({DEDUP_ALBUMS}) GROUP BY 1),
ids AS (SELECT DISTINCT artist_id, track_id FROM ({JOIN_ALBUM_TRACKS})),
det AS (SELECT DISTINCT track_id FROM ({DETAIL_ENTRIES})),
tr AS (SELECT artist_id, count(*) AS listed, count(det.track_id) AS detailed
       FROM ids LEFT JOIN det USING (track_id) GROUP BY 1),
cat AS (SELECT artist_id, count(*) AS n FROM raw_catalog GROUP BY 1)
SELECT r.artist_id, r.artist, coalesce(listed.n, 0) AS albums_listed, coalesce(kept.n, 0) AS albums_in_scope,
       coalesce(tr.listed, 0) AS track_ids_listed, coalesce(tr.detailed, 0) AS track_ids_detailed,
       coalesce(cat.n, 0) AS catalog_tracks
FROM roster r LEFT JOIN listed USING (artist_id) LEFT JOIN kept USING (artist_id)
LEFT JOIN tr USING (artist_id) LEFT JOIN cat USING (artist_id)
""")

QUARANTINE_BAD_RESPONSES = f"""
WITH t AS (SELECT p.*, u.item, u.pos - 1 AS position FROM album_track_pages p,
                                 unnest(p.items) WITH ORDINALITY AS u(item, pos)),
d AS (SELECT x.batch_no, x.artist_id, x.fetched_at, u.pos - 1 AS position, u.e
      FROM track_details x, unnest(x.tracks) WITH ORDINALITY AS u(e, pos))
SELECT DISTINCT * FROM (
  SELECT 'album_pages' AS source, artist_id, fetched_at, "offset" AS page_key, NULL::BIGINT AS position,
         NULL::VARCHAR AS element_id, 'null_items' AS reason FROM album_pages WHERE items IS NULL
  UNION ALL
  SELECT 'album_track_pages', artist_id, fetched_at, "offset", NULL, NULL, 'null_items'
  FROM album_track_pages WHERE items IS NULL
  UNION ALL
  SELECT 'album_pages', p.artist_id, p.fetched_at, p."offset", u.pos - 1, u.item.id, 'missing_id'
  FROM album_pages p, unnest(p.items) WITH ORDINALITY AS u(item, pos)
  WHERE u.item.id IS NULL OR u.item.id = ''
  UNION ALL
  SELECT 'album_pages', p.artist_id, p.fetched_at, p."offset", u.pos - 1, u.item.id, 'bad_date'
  FROM album_pages p, unnest(p.items) WITH ORDINALITY AS u(item, pos)
  WHERE {year_of('u.item.release_date')} IS NULL
  UNION ALL
  SELECT 'album_track_pages', artist_id, fetched_at, "offset", position, item.id, 'missing_id'
  FROM t WHERE item.id IS NULL OR item.id = ''
  UNION ALL
  SELECT 'track_details', artist_id, fetched_at, batch_no, position, NULL, 'null_entry' FROM d WHERE e IS NULL
  UNION ALL
  SELECT 'track_details', artist_id, fetched_at, batch_no, position, e.id, 'missing_id'
  FROM d WHERE e IS NOT NULL AND (e.id IS NULL OR e.id = '')
  UNION ALL
  SELECT 'track_details', artist_id, fetched_at, batch_no, position, e.id, 'bad_date'
  FROM d WHERE e IS NOT NULL AND {year_of('e.album.release_date')} IS NULL)
"""

MARKET_AVAILABILITY = f"""
SELECT artist_id, album_id, list_sort(list(DISTINCT market)) AS markets,
       list_contains(list(DISTINCT market), 'KR') AS in_kr, count(*) AS listings
FROM ({ALBUM_ITEMS}) WHERE album_id IS NOT NULL GROUP BY artist_id, album_id
"""

ALBUM_TRACK_COMPLETENESS = f"""
WITH kept AS (SELECT DISTINCT album_id FROM ({DEDUP_ALBUMS})),
declared AS (SELECT album_id, max(total_tracks) AS declared_tracks FROM ({ALBUM_ITEMS}) GROUP BY album_id),
ids AS (SELECT DISTINCT album_id, track_id FROM ({FILTER_VALID_TRACK_ID})),
lk AS (SELECT track_id FROM ({DETAIL_LOOKUP})),
c AS (SELECT ids.album_id, count(*) AS listed_ids, count(lk.track_id) AS detailed_ids
      FROM ids LEFT JOIN lk ON ids.track_id = lk.track_id GROUP BY ids.album_id)
SELECT kept.album_id, declared.declared_tracks, coalesce(c.listed_ids, 0) AS listed_ids,
       coalesce(c.detailed_ids, 0) AS detailed_ids,
       coalesce(coalesce(c.listed_ids, 0) = declared.declared_tracks
                AND coalesce(c.detailed_ids, 0) = coalesce(c.listed_ids, 0), false) AS complete
FROM kept LEFT JOIN declared ON kept.album_id IS NOT DISTINCT FROM declared.album_id
LEFT JOIN c ON kept.album_id IS NOT DISTINCT FROM c.album_id
"""

SHARED_TRACKS_ACROSS_ARTISTS = f"""
SELECT track_id, count(*) AS artists, list(artist_id ORDER BY roster_pos) AS artist_ids,
       arg_min(artist_id, roster_pos) AS keeper
FROM ({DEDUP_ARTIST_TRACK_IDS}) GROUP BY track_id HAVING count(*) >= 2
"""

CROSS_ARTIST_TITLE_COLLISIONS = with_catalogs(f"""
SELECT track_name, count(DISTINCT artist_id) AS artist_ids, count(*) AS rows,
       list_sort(list(DISTINCT artist)) AS artists
FROM ({NON_VARIANT_ROWS}) WHERE track_name IS NOT NULL
GROUP BY track_name HAVING count(DISTINCT artist_id) >= 2
""")

ISRC_SHARED_RECORDINGS = with_catalogs("""
SELECT isrc, count(DISTINCT track_id) AS tracks, count(DISTINCT track_name) AS titles,
       list_sort(list(DISTINCT track_id)) AS track_ids
FROM raw_catalog WHERE isrc IS NOT NULL GROUP BY isrc HAVING count(DISTINCT track_id) >= 2
""")

ALBUM_POPULARITY_SUMMARY = with_catalogs("""
SELECT album_id, min(album_name) AS album_name, count(DISTINCT artist_id) AS artist_ids, count(*) AS tracks,
       count(popularity) AS rated, avg(popularity) AS mean_popularity, max(popularity) AS max_popularity,
       first(track_id ORDER BY popularity DESC NULLS LAST, track_number ASC NULLS LAST, track_id) AS lead_track_id,
       first(track_name ORDER BY popularity DESC NULLS LAST, track_number ASC NULLS LAST, track_id) AS lead_track_name
FROM raw_catalog GROUP BY album_id
""")

POPULARITY_RANK_IN_ALBUM = with_catalogs("""
SELECT track_id, album_id,
       row_number() OVER (PARTITION BY album_id ORDER BY popularity DESC NULLS LAST,
                          track_number ASC NULLS LAST, track_id) AS rank,
       count(*) OVER (PARTITION BY album_id) AS album_tracks, popularity
FROM raw_catalog
""")

_DAY = (
    "(CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(release_date, '%Y-%m-%d') AS DATE) END)"
)

RELEASE_GAP_PER_ARTIST = with_catalogs(f"""
, d AS (SELECT DISTINCT artist_id, {_DAY} AS release_day FROM raw_catalog WHERE {_DAY} IS NOT NULL),
g AS (SELECT artist_id, release_day, lag(release_day) OVER (PARTITION BY artist_id ORDER BY release_day) AS prev_release_day
      FROM d)
SELECT artist_id, release_day, prev_release_day, CAST(release_day - prev_release_day AS BIGINT) AS gap_days
FROM g WHERE prev_release_day IS NOT NULL
""")

ARTIST_ACTIVITY_TIMELINE = with_catalogs("""
SELECT artist_id, min(artist) AS artist, min(release_year) AS first_year, max(release_year) AS last_year,
       count(DISTINCT release_year) AS active_years, count(*) AS tracks, count(DISTINCT album_id) AS albums
FROM raw_catalog GROUP BY artist_id
""")

_KEYWORDS = VARIANT_REGEX[len("(?i)"):].split("|")

VARIANT_REMOVAL_BY_KEYWORD = with_catalogs(
    "SELECT keyword, count(r.track_name) FILTER (WHERE regexp_matches(r.track_name, '(?i)' || keyword)) AS matches\n"
    "FROM (VALUES " + ", ".join(f"('{k}')" for k in _KEYWORDS) + ") AS k(keyword)\n"
    "CROSS JOIN (SELECT track_name FROM raw_catalog WHERE track_name IS NOT NULL) r GROUP BY keyword"
)

COERCE_RELEASE_DATES = f"""
WITH t AS ({_DATE_TEXTS}),
p AS (SELECT release_date,
             CASE WHEN regexp_full_match(release_date, '[0-9]{{4}}') THEN 'year'
                  WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}')
                       AND CAST(substr(release_date, 6, 2) AS INT) BETWEEN 1 AND 12 THEN 'month'
                  WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                       AND try_strptime(release_date, '%Y-%m-%d') IS NOT NULL THEN 'day' END AS precision
      FROM t)
SELECT release_date, precision,
       CASE WHEN precision IS NOT NULL THEN CAST(substr(release_date, 1, 4) AS BIGINT) END AS release_year,
       CASE WHEN precision IN ('month', 'day') THEN CAST(substr(release_date, 6, 2) AS BIGINT) END AS release_month,
       CASE WHEN precision = 'day' THEN CAST(substr(release_date, 9, 2) AS BIGINT) END AS release_day,
       CASE WHEN precision = 'day' THEN CAST(strptime(release_date, '%Y-%m-%d') AS DATE) END AS release_day_date,
       precision IS NULL AS failed
FROM p
"""

ARTIST_COLLABORATION_COMPONENTS = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT a.artist_id, a.album_id FROM ({ALBUM_ITEMS}) a JOIN roster r ON a.artist_id = r.artist_id
  WHERE a.market = 'KR' AND a.album_id IS NOT NULL),
links AS (SELECT DISTINCT x.artist_id AS src, y.artist_id AS dst FROM edges x JOIN edges y ON x.album_id = y.album_id),
reach(src, dst) AS (
  SELECT artist_id, artist_id FROM roster
  UNION
  SELECT reach.src, links.dst FROM reach JOIN links ON reach.dst = links.src)
SELECT reach.src AS artist_id, arg_min(r.artist_id, r.roster_pos) AS component, count(*) AS component_size
FROM reach JOIN roster r ON reach.dst = r.artist_id GROUP BY reach.src
"""

_DISTINCT_RESPONSES = """
  SELECT 'album_pages' AS source, artist_id, fetched_at, coalesce(len(items), 0) AS entries
  FROM (SELECT DISTINCT ON (artist_id, market, fetched_at, "offset") * FROM album_pages)
  UNION ALL
  SELECT 'album_track_pages', artist_id, fetched_at, coalesce(len(items), 0)
  FROM (SELECT DISTINCT ON (album_id, artist_id, fetched_at, "offset") * FROM album_track_pages)
  UNION ALL
  SELECT 'track_details', artist_id, fetched_at, coalesce(len(tracks), 0)
  FROM (SELECT DISTINCT ON (batch_no) * FROM track_details)
"""

CRAWL_PROGRESS_HOURLY = f"""
SELECT source, date_trunc('hour', fetched_at) AS window_start, count(*) AS responses, sum(entries) AS entries
FROM ({_DISTINCT_RESPONSES}) GROUP BY ALL
"""

POPULARITY_CHANGES = """
WITH o AS (
  SELECT DISTINCT ON (d.batch_no, u.t.id) u.t.id AS track_id, d.batch_no, d.fetched_at, u.t.popularity AS p
  FROM track_details d, unnest(d.tracks) AS u(t)
  WHERE u.t IS NOT NULL AND u.t.id <> '' AND u.t.popularity IS NOT NULL),
l AS (SELECT *, lag(fetched_at) OVER w AS pf, lag(p) OVER w AS pp FROM o
      WINDOW w AS (PARTITION BY track_id ORDER BY fetched_at, batch_no))
SELECT track_id, fetched_at, pf AS prev_fetched_at, p AS popularity, pp AS prev_popularity, p - pp AS delta
FROM l WHERE pp IS NOT NULL AND p <> pp
"""

ALBUM_FIRST_SEEN = """
WITH r AS (SELECT DISTINCT ON (artist_id, market, fetched_at, "offset") * FROM album_pages),
i AS (SELECT DISTINCT r.artist_id, r.market, r.fetched_at, r."offset", u.item.id AS album_id
      FROM r, unnest(r.items) AS u(item) WHERE u.item.id IS NOT NULL)
SELECT album_id, min(fetched_at) AS first_seen, first(artist_id ORDER BY fetched_at, artist_id) AS first_artist_id,
       count(*) AS listings
FROM i GROUP BY album_id
"""

ARTIST_CRAWL_SESSIONS = f"""
WITH e AS (SELECT artist_id, fetched_at FROM ({_DISTINCT_RESPONSES})),
g AS (SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL
                       OR fetched_at - lag(fetched_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM e WINDOW w AS (PARTITION BY artist_id ORDER BY fetched_at)),
s AS (SELECT *, sum(opens) OVER (PARTITION BY artist_id ORDER BY fetched_at
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT artist_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS responses
FROM s GROUP BY artist_id, sid
"""

_STATE = "track_name, popularity, duration_ms, explicit, album_id, release_date, isrc"

TRACK_DETAIL_HISTORY = f"""
WITH observed AS (
    SELECT track_id, fetched_at, row({_STATE}) AS state FROM ({DETAIL_ENTRIES}) WHERE track_id <> ''
    QUALIFY row_number() OVER (PARTITION BY track_id, fetched_at ORDER BY batch_no DESC, entry_pos DESC) = 1),
starts AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY track_id ORDER BY fetched_at)
    QUALIFY row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w)
SELECT track_id, {', '.join(f'state[{i}] AS {name}' for i, name in enumerate(_STATE.split(', '), 1))},
       fetched_at AS valid_from, lead(fetched_at) OVER (PARTITION BY track_id ORDER BY fetched_at) AS valid_to
FROM starts
"""

PLAN_MISSING_REQUESTS = f"""
WITH RECURSIVE wanted AS (
    SELECT 'albums' AS kind, artist_id AS listing FROM roster
    UNION SELECT 'album_tracks', album_id FROM ({DEDUP_ALBUMS})),
pages AS (
    SELECT kind, listing, "offset" AS page_offset, n FROM (
        SELECT 'albums' AS kind, artist_id AS listing, "offset", fetched_at, len(items) AS n FROM album_pages WHERE market = 'KR'
        UNION ALL SELECT 'album_tracks', album_id, "offset", fetched_at, len(items) FROM album_track_pages)
    WHERE n IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY kind, listing, "offset" ORDER BY fetched_at DESC, n DESC) = 1),
walk AS (
    SELECT kind, listing, 0 AS page_offset FROM wanted
    UNION SELECT w.kind, w.listing, w.page_offset + p.n FROM walk w JOIN pages p USING (kind, listing, page_offset) WHERE p.n > 0),
missing AS (
    SELECT * FROM ({DEDUP_ARTIST_TRACK_IDS}) WHERE track_id NOT IN (SELECT track_id FROM ({DETAIL_LOOKUP}))
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY roster_pos) = 1),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY album_pos, track_pos, album_id, track_id) - 1 AS no FROM missing)
SELECT kind, CASE kind WHEN 'albums' THEN listing END AS artist_id, CASE kind WHEN 'album_tracks' THEN listing END AS album_id,
       page_offset, NULL AS track_ids
FROM walk ANTI JOIN pages USING (kind, listing, page_offset)
UNION ALL
SELECT 'tracks', artist_id, NULL, no // 50 * 50, list(track_id ORDER BY no) FROM numbered GROUP BY artist_id, no // 50
"""
