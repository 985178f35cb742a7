"""Crawl health: coverage per artist, response validation, markets, completeness,
shared tracks and the artist collaboration network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.functions import dates
from setlist.operators import filters
from setlist.operators.graph import connected_components
from setlist.plans import catalog
from setlist.sources import responses


# --- coverage -----------------------------------------------------------------------

def crawl_coverage_report(
    roster: DataFrame,
    album_pages: DataFrame,
    album_track_pages: DataFrame,
    track_details: DataFrame,
    raw: DataFrame,
) -> DataFrame:
    """Albums and tracks listed, kept, detailed and catalogued per roster artist.

    Each measure is a per-artist aggregate (one row per artist), left-joined to
    the roster so artists without a listing report zeros.
    """
    listed = (
        responses.scan_album_pages(album_pages, drop_repeats=False, columns=["album_id"])
        .filter(F.col("market") == filters.DEFAULT_MARKET)
        .groupBy("artist_id")
        .agg(F.count_distinct("album_id").alias("albums_listed"))
    )
    # The same album and pair stages as the catalog build, so the counts agree with it by construction.
    kept = catalog.build_albums(roster, album_pages)
    in_scope = kept.groupBy("artist_id").agg(F.count_distinct("album_id").alias("albums_in_scope"))
    pairs = catalog.build_pairs(kept, album_track_pages)
    artist_ids = pairs.select("artist_id", "track_id").distinct()
    detailed_ids = (
        responses.scan_track_details(track_details, drop_repeats=False)
        .select("track_id")
        .distinct()
        .withColumn("_detailed", F.lit(True))
    )
    tracks = (
        artist_ids.join(detailed_ids, "track_id", "left")
        .groupBy("artist_id")
        .agg(
            F.count(F.lit(1)).alias("track_ids_listed"),
            F.count_if(F.col("_detailed").isNotNull()).alias("track_ids_detailed"),
        )
    )
    catalogued = raw.groupBy("artist_id").agg(F.count(F.lit(1)).alias("catalog_tracks"))
    out = roster.select("artist_id", "artist")
    for part in (listed, in_scope, tracks, catalogued):
        out = out.join(part, "artist_id", "left")
    counts = ["albums_listed", "albums_in_scope", "track_ids_listed", "track_ids_detailed", "catalog_tracks"]
    return out.select("artist_id", "artist", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


# --- validation -----------------------------------------------------------------------

REJECT_COLUMNS = ["source", "artist_id", "fetched_at", "page_key", "position", "element_id", "reason"]


def _no_year(date: Column) -> Column:
    return dates.release_year(date).isNull()


def _missing_id(element_id: Column) -> Column:
    return element_id.isNull() | (element_id == F.lit(""))


def _rejects(
    source: str, page_key: str, rows: DataFrame, list_col: str, checks: dict[str, Column], null_lists: bool = True
) -> DataFrame:
    """Rejected elements of one response table: one row per (element, reason).

    With ``null_lists`` a response whose list is null is itself rejected.
    """
    whole = rows.filter(F.col(list_col).isNull()).select(
        F.lit(source).alias("source"), "artist_id", "fetched_at", F.col(page_key).alias("page_key"),
        F.lit(None).cast("bigint").alias("position"), F.lit(None).cast("string").alias("element_id"),
        F.lit("null_items").alias("reason"),
    )
    elements = rows.select(
        "artist_id", "fetched_at", F.col(page_key).alias("page_key"), F.posexplode(list_col).alias("position", "e")
    )
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]), lambda r: r.isNotNull()
    )
    per_element = elements.select(
        F.lit(source).alias("source"), "artist_id", "fetched_at", "page_key",
        F.col("position").cast("bigint").alias("position"), F.col("e.id").alias("element_id"),
        F.explode(reasons).alias("reason"),
    )
    return whole.unionByName(per_element) if null_lists else per_element


def quarantine_bad_responses(album_pages: DataFrame, album_track_pages: DataFrame, track_details: DataFrame) -> DataFrame:
    """Every element the catalog build cannot use, with one row per reason; repeats collapse."""
    e = F.col("e")
    album_rejects = _rejects(
        "album_pages", "offset", album_pages, "items",
        {"missing_id": _missing_id(e["id"]), "bad_date": _no_year(e["release_date"])},
    )
    track_rejects = _rejects(
        "album_track_pages", "offset", album_track_pages, "items", {"missing_id": _missing_id(e["id"])}
    )
    detail_rejects = _rejects(
        "track_details", "batch_no", track_details, "tracks",
        {
            "null_entry": e.isNull(),
            "missing_id": e.isNotNull() & _missing_id(e["id"]),
            "bad_date": e.isNotNull() & _no_year(e["album"]["release_date"]),
        },
        null_lists=False,
    )
    rejects = album_rejects.unionByName(track_rejects).unionByName(detail_rejects).distinct()
    return rejects.select(*REJECT_COLUMNS)


def accepted_elements(album_pages: DataFrame, album_track_pages: DataFrame, track_details: DataFrame) -> dict[str, DataFrame]:
    """Elements passing validation, flattened by the scans and otherwise unchanged."""
    albums = responses.scan_album_pages(album_pages).filter(
        ~_missing_id(F.col("album_id")) & ~_no_year(F.col("release_date"))
    )
    tracks = responses.scan_album_track_pages(album_track_pages).filter(~_missing_id(F.col("track_id")))
    details = responses.scan_track_details(track_details).filter(
        ~_missing_id(F.col("track_id")) & ~_no_year(F.col("release_date"))
    )
    return {"album_pages": albums, "album_track_pages": tracks, "track_details": details}


# --- markets and completeness -------------------------------------------------------

def market_availability(album_pages: DataFrame) -> DataFrame:
    listed = responses.scan_album_pages(album_pages, columns=["album_id"]).filter(F.col("album_id").isNotNull())
    out = listed.groupBy("artist_id", "album_id").agg(
        F.array_sort(F.collect_set("market")).alias("markets"), F.count(F.lit(1)).alias("listings")
    )
    return out.select("artist_id", "album_id", "markets", F.array_contains("markets", "KR").alias("in_kr"), "listings")


def album_track_completeness(
    roster: DataFrame, album_pages: DataFrame, album_track_pages: DataFrame, track_details: DataFrame
) -> DataFrame:
    """Declared album size versus track ids listed and detailed, per kept album."""
    kept = catalog.dedup_albums(catalog.scoped_albums(roster, album_pages)).select("album_id").distinct()
    declared = (
        responses.scan_album_pages(album_pages, drop_repeats=False, columns=["album_id", "total_tracks"])
        .groupBy("album_id")
        .agg(F.max("total_tracks").alias("declared_tracks"))
    )
    ids = catalog.valid_track_entries(album_track_pages).select("album_id", "track_id").distinct()
    lookup_ids = catalog.track_detail_lookup(responses.scan_track_details(track_details, drop_repeats=False)).select(
        "track_id", F.lit(True).alias("_detailed")
    )
    counted = (
        ids.join(lookup_ids, "track_id", "left")
        .groupBy("album_id")
        .agg(F.count(F.lit(1)).alias("listed_ids"), F.count_if(F.col("_detailed").isNotNull()).alias("detailed_ids"))
    )
    out = kept.join(declared, "album_id", "left").join(counted, "album_id", "left")
    listed = F.coalesce(F.col("listed_ids"), F.lit(0)).cast("bigint")
    detailed = F.coalesce(F.col("detailed_ids"), F.lit(0)).cast("bigint")
    complete = F.coalesce((listed == F.col("declared_tracks")) & (detailed == listed), F.lit(False))
    return out.select(
        "album_id", "declared_tracks", listed.alias("listed_ids"), detailed.alias("detailed_ids"), complete.alias("complete")
    )


def shared_tracks_across_artists(artist_track_ids: DataFrame) -> DataFrame:
    """Track ids listed by two or more artists, ordered by roster position, with the keeper."""
    grouped = artist_track_ids.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("artists"),
        F.array_sort(F.collect_list(F.struct("roster_pos", "artist_id"))).alias("_by_pos"),
    )
    ids = F.transform("_by_pos", lambda s: s["artist_id"])
    return grouped.filter(F.col("artists") >= 2).select(
        "track_id", "artists", ids.alias("artist_ids"), F.col("_by_pos")[0]["artist_id"].alias("keeper")
    )


# --- collaboration network --------------------------------------------------------------

def artist_collaboration_components(roster: DataFrame, album_pages: DataFrame) -> DataFrame:
    """Connected groups of roster artists linked by albums both list (KR listings), named by their first roster artist.

    An album listed by many artists links each of them to the first one, so it
    adds one edge per artist rather than all artist pairs.
    """
    members = roster.select("artist_id", "roster_pos")
    listed = (
        responses.scan_album_pages(album_pages, drop_repeats=False, columns=["album_id"])
        .filter((F.col("market") == filters.DEFAULT_MARKET) & F.col("album_id").isNotNull())
        .join(members, "artist_id")
        .select("album_id", F.col("roster_pos").alias("src"))
    )
    first = listed.groupBy("album_id").agg(F.min("src").alias("dst"))
    links = connected_components(listed.join(first, "album_id").filter("src > dst").select("src", "dst"))
    labels = members.join(links.withColumnRenamed("node", "roster_pos"), "roster_pos", "left").select(
        "artist_id", F.coalesce("component", "roster_pos").alias("label")
    )
    heads = members.select(F.col("roster_pos").alias("label"), F.col("artist_id").alias("component"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(heads, "label").join(sizes, "label").select("artist_id", "component", "component_size")
