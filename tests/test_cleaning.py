"""Cleaning: hand-written dedup cases and laws that must hold on any input."""

from pyspark.sql import functions as F

from compare import scale_dir
from setlist import schemas
from setlist.jobs import inputs
from setlist.plans import cleaning

RAW_DEFAULTS = dict(
    artist_id="A1", album_id="AL", album_name="n", album_type="album", track_id=None, isrc=None,
    release_date="2020-01-01", release_year=2020, duration_ms=200000, duration_min=3.3, explicit=False,
    disc_number=1, track_number=1, song_age_years=5, staying_index=1.0,
)


def raw_rows(spark, rows):
    full = []
    for i, r in enumerate(rows):
        row = {**RAW_DEFAULTS, "track_id": f"T{i}", **r}
        full.append(tuple(row[c] for c in schemas.RAW_COLUMNS))
    return spark.createDataFrame(full, schemas.TRACKS_RAW)


def test_title_dedup_cases(spark):
    raw = raw_rows(spark, [
        dict(artist="A", track_name="Echo", popularity=70),
        dict(artist="B", track_name="Echo", popularity=60),
        dict(artist="A", track_name="ECHO", popularity=10),
        dict(artist="A", track_name="Tide", popularity=10),
        dict(artist="A", track_name="Tide", popularity=None),
        dict(artist="A", track_name="Fog", popularity=None),
        dict(artist="B", track_name="Fog", popularity=None),
        dict(artist="A", track_name=None, popularity=5),
        dict(artist="B", track_name=None, popularity=9),
        dict(artist="A", track_name="Glass", popularity=50, release_date="2021-01-01"),
        dict(artist="B", track_name="Glass", popularity=50, release_date="2019-01-01"),
        dict(artist="A", track_name="Glass (Live)", popularity=99),
    ])
    clean = {r.track_name: r for r in cleaning.clean_catalog(raw).collect()}
    assert set(clean) == {"Echo", "ECHO", "Tide", "Fog", None, "Glass"}
    assert clean["Echo"].artist == "A"
    assert clean["Tide"].popularity == 10
    assert clean[None].popularity == 9
    assert clean["Glass"].release_date == "2019-01-01"
    counts = {r.track_name: r.n for r in cleaning.title_counts(cleaning.non_variant_rows(raw)).collect()}
    assert None not in counts and counts["Echo"] == 2


def test_cleaning_laws(spark, data_root):
    raw = inputs.raw_catalog(spark, scale_dir("odd")).cache()
    clean = cleaning.clean_catalog(raw).cache()
    audit = cleaning.cleaning_audit(raw, clean).first()
    assert audit.input_rows == raw.count()
    assert audit.remaining_rows + audit.variant_rows == audit.input_rows
    assert audit.final_rows == clean.count()
    assert audit.repeated_titles_after == 0
    titles = clean.select("track_name").distinct().count()
    assert titles == clean.count()
    # Each survivor carries its title's highest popularity among non-variant rows.
    best = cleaning.non_variant_rows(raw).groupBy("track_name").agg(F.max("popularity").alias("m"))
    joined = clean.join(best, clean.track_name.eqNullSafe(best.track_name))
    assert joined.filter(~F.col("popularity").eqNullSafe(F.col("m"))).count() == 0
    # Cleaning again changes nothing.
    again = cleaning.clean_catalog(raw_like(clean, raw))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, clean.collect()), key=repr)


def raw_like(clean, raw):
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in raw.schema.fields if f.name not in clean.columns]
    return clean.select("*", *missing).select(*schemas.RAW_COLUMNS)


def test_result_ignores_partitioning(spark, data_root):
    raw = inputs.raw_catalog(spark, scale_dir("odd")).cache()
    one = cleaning.clean_catalog(raw.repartition(1)).collect()
    many = cleaning.clean_catalog(raw.repartition(13)).collect()
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_hot_title_spread_over_many_tasks(spark):
    # Made-up rows: one generic title holds a large share of all rows, across 16 partitions.
    rows = [dict(artist=f"A{i % 50}", track_name="Intro", popularity=i % 97) for i in range(6000)]
    rows += [dict(artist="B", track_name=f"Song {i}", popularity=i % 50) for i in range(3000)]
    raw = raw_rows(spark, rows).repartition(16)
    clean = cleaning.clean_catalog(raw)
    intro = clean.filter(F.col("track_name") == "Intro").collect()
    assert len(intro) == 1 and intro[0].popularity == 96
    assert clean.count() == 3001


def test_duration_trend_by_quarter(spark):
    from setlist.plans import analyses

    rows = [
        dict(artist="A", track_name="a", popularity=1, release_date="2020-02-01", duration_ms=60000),
        dict(artist="A", track_name="b", popularity=1, release_date="2020-05-01", duration_ms=120000),
        dict(artist="A", track_name="c", popularity=1, release_date="2020", duration_ms=180000),
        dict(artist="A", track_name="d", popularity=1, release_date="2021-11-30", release_year=2021, duration_ms=None),
    ]
    clean = cleaning.clean_catalog(raw_rows(spark, rows))
    got = {(r.release_year, r.quarter): (r.mean_minutes, r.change) for r in analyses.duration_trend(clean, "quarter").collect()}
    assert got == {(2020, None): (3.0, None), (2020, 1): (1.0, -2.0), (2020, 2): (2.0, 1.0), (2021, 4): (None, None)}
