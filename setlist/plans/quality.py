"""Catalog quality: what the title rules collapse or miss, album summaries,
release cadence and date coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setlist.functions import dates, text


def cross_artist_title_collisions(non_variant_raw: DataFrame) -> DataFrame:
    """Exact titles held by two or more artist ids (the global title dedup keeps one)."""
    titled = non_variant_raw.filter(F.col("track_name").isNotNull())
    out = titled.groupBy("track_name").agg(
        F.count_distinct("artist_id").alias("artist_ids"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("artist")).alias("artists"),
    )
    return out.filter(F.col("artist_ids") >= 2)


def isrc_shared_recordings(raw: DataFrame) -> DataFrame:
    """Recording codes carried by two or more track ids."""
    coded = raw.filter(F.col("isrc").isNotNull())
    out = coded.groupBy("isrc").agg(
        F.count_distinct("track_id").alias("tracks"),
        F.count_distinct("track_name").alias("titles"),
        F.array_sort(F.collect_set("track_id")).alias("track_ids"),
    )
    return out.filter(F.col("tracks") >= 2)


def album_popularity_summary(raw: DataFrame) -> DataFrame:
    """Per album: name, artists, size, popularity summary and its lead track.

    The lead track is the least row under (popularity desc nulls last, track
    number nulls last, track id), found by ``min`` over a sort-key struct, so it
    combines map-side like any other aggregate.
    """
    lead_key = F.struct(
        F.col("popularity").isNull().alias("a"), (-F.col("popularity")).alias("b"),
        F.col("track_number").isNull().alias("c"), F.col("track_number").alias("d"),
        F.col("track_id").alias("track_id"), F.col("track_name").alias("track_name"),
    )
    out = raw.groupBy("album_id").agg(
        F.min("album_name").alias("album_name"),
        F.count_distinct("artist_id").alias("artist_ids"),
        F.count(F.lit(1)).alias("tracks"),
        F.count("popularity").alias("rated"),
        F.avg("popularity").cast("double").alias("mean_popularity"),
        F.max("popularity").alias("max_popularity"),
        F.min(lead_key).alias("_lead"),
    )
    return out.select(
        "album_id", "album_name", "artist_ids", "tracks", "rated", "mean_popularity", "max_popularity",
        F.col("_lead.track_id").alias("lead_track_id"), F.col("_lead.track_name").alias("lead_track_name"),
    )


def popularity_rank_in_album(raw: DataFrame) -> DataFrame:
    """Each track's popularity rank within its album (album sizes are small and bounded)."""
    order = [F.col("popularity").desc_nulls_last(), F.col("track_number").asc_nulls_last(), F.col("track_id").asc()]
    w = Window.partitionBy("album_id")
    return raw.select(
        "track_id", "album_id",
        F.row_number().over(w.orderBy(*order)).cast("bigint").alias("rank"),
        F.count(F.lit(1)).over(w).alias("album_tracks"),
        "popularity",
    )


def release_gap_per_artist(raw: DataFrame) -> DataFrame:
    """Days between consecutive distinct full release dates per artist.

    Distinct (artist, day) pairs are few per artist (at most one per calendar
    day), so the per-artist window stays small even for a very large artist.
    """
    days = raw.select("artist_id", dates.day_date("release_date").alias("release_day")).filter(
        F.col("release_day").isNotNull()
    ).distinct()
    prev = F.lag("release_day").over(Window.partitionBy("artist_id").orderBy("release_day"))
    out = days.withColumn("prev_release_day", prev).filter(F.col("prev_release_day").isNotNull())
    return out.select(
        "artist_id", "release_day", "prev_release_day",
        F.datediff("release_day", "prev_release_day").cast("bigint").alias("gap_days"),
    )


def artist_activity_timeline(raw: DataFrame) -> DataFrame:
    return raw.groupBy("artist_id").agg(
        F.min("artist").alias("artist"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count_distinct("release_year").alias("active_years"),
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("album_id").alias("albums"),
    )


def variant_removal_by_keyword(raw: DataFrame, keywords=text.VARIANT_KEYWORDS) -> DataFrame:
    """Rows matched by each variant keyword, all counted in one pass over the catalog."""
    titled = raw.filter(F.col("track_name").isNotNull())
    counts = titled.agg(
        *[F.count_if(text.keyword_matches("track_name", k)).alias(f"k{i}") for i, k in enumerate(keywords)]
    )
    pairs = F.array(
        *[F.struct(F.lit(k).alias("keyword"), F.col(f"k{i}").alias("matches")) for i, k in enumerate(keywords)]
    )
    return counts.select(F.inline(pairs))


def title_case_collisions(clean: DataFrame) -> DataFrame:
    """Exact titles that coincide after NFC, case folding and white-space normalisation."""
    titled = clean.filter(F.col("track_name").isNotNull()).select(
        "track_name", text.normalize_title("track_name").alias("norm_title")
    )
    out = titled.groupBy("norm_title").agg(
        F.count_distinct("track_name").alias("titles"), F.array_sort(F.collect_set("track_name")).alias("variants")
    )
    return out.filter(F.col("titles") >= 2)


def title_similarity_variants(raw: DataFrame) -> DataFrame:
    """Titles of one artist that name the same song but differ in writing.

    A song key drops credits and version tags in brackets or after a dash,
    then normalises Unicode form, case, punctuation and spacing.  Grouping by
    (artist id, song key) finds the variants with one shuffle and never
    compares titles pairwise.
    """
    base = text.song_key(F.col("track_name"))
    keyed = raw.filter(F.col("track_name").isNotNull()).select(
        "artist_id", "artist", "track_name", base.alias("song_key")
    ).filter(F.col("song_key") != F.lit(""))
    out = keyed.groupBy("artist_id", "song_key").agg(
        F.min("artist").alias("artist"),
        F.count_distinct("track_name").alias("titles"),
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("track_name")).alias("variants"),
    )
    return out.filter(F.col("titles") >= 2).select("artist_id", "artist", "song_key", "titles", "rows", "variants")


def coerce_release_dates(date_texts: DataFrame) -> DataFrame:
    """Typed parts and precision of each distinct date text; ``failed`` flags invalid text."""
    d = F.col("release_date")
    precision = dates.date_precision(d)
    year = F.when(precision.isNotNull(), dates.release_year(d))
    month = F.when(precision.isin("month", "day"), dates.date_part(d, 2).try_cast("bigint"))
    day = F.when(precision == "day", dates.date_part(d, 3).try_cast("bigint"))
    return date_texts.select(
        "release_date",
        precision.alias("precision"),
        year.alias("release_year"),
        month.alias("release_month"),
        day.alias("release_day"),
        dates.day_date(d).alias("release_day_date"),
        precision.isNull().alias("failed"),
    )
