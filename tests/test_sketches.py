"""Approximate aggregates stay within their stated error bounds (checked against exact counts)."""

from pyspark.sql import functions as F

from compare import scale_dir
from setlist.jobs import analyses, inputs


def test_distinct_tracks_within_five_percent(spark, data_root):
    d = scale_dir("sf0.01")
    approx = {r.artist_id: r.approx_tracks for r in analyses.approx_distinct_tracks_by_artist(spark, d).collect()}
    flat = inputs.track_details_flat(spark, d)
    exact = flat.filter(F.col("track_id") != "").groupBy("artist_id").agg(F.count_distinct("track_id").alias("n"))
    for r in exact.collect():
        assert abs(approx[r.artist_id] - r.n) <= 0.05 * r.n


def test_duration_quantiles_within_rank_error(spark, data_root):
    d = scale_dir("sf0.01")
    raw = inputs.raw_catalog(spark, d).filter(F.col("duration_ms").isNotNull()).cache()
    approx = analyses.approx_duration_quantiles(spark, d)
    joined = raw.join(approx, "artist_id")
    shares = joined.groupBy("artist_id", "n", "approx_median", "approx_p90").agg(
        *[F.avg((F.col("duration_ms") < F.col(c)).cast("double")).alias(f"below_{c}") for c in ("approx_median", "approx_p90")],
        *[F.avg((F.col("duration_ms") <= F.col(c)).cast("double")).alias(f"upto_{c}") for c in ("approx_median", "approx_p90")],
        F.sum((F.col("duration_ms") == F.col("approx_median")).cast("int")).alias("hits_median"),
    ).collect()
    for r in shares:
        assert r.below_approx_median <= 0.51 and r.upto_approx_median >= 0.49
        assert r.below_approx_p90 <= 0.91 and r.upto_approx_p90 >= 0.89
        assert r.hits_median >= 1


def test_heavy_hitters_bounds(spark, data_root):
    d = scale_dir("sf0.01")
    support, error = 0.001, 0.0002
    got = {r.track_name: r.approx_count for r in analyses.approx_title_heavy_hitters(spark, d, support, error).collect()}
    titled = inputs.raw_catalog(spark, d).filter(F.col("track_name").isNotNull())
    n = titled.count()
    exact = {r.track_name: r.c for r in titled.groupBy("track_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    for title, count in exact.items():
        if count >= support * n:
            assert title in got
        if count < (support - error) * n:
            assert title not in got
    for title, est in got.items():
        assert exact[title] - error * n <= est <= exact[title]


def test_heavy_hitters_with_tight_budget(spark):
    # Made-up titles: one hot title among many rare ones, with a small counter budget.
    rows = [("Intro",)] * 300 + [(f"t{i % 700}",) for i in range(2000)]
    raw = spark.createDataFrame(rows, "track_name string").repartition(5)
    from setlist.plans import sketches

    got = {r.track_name: r.approx_count for r in sketches.approx_title_heavy_hitters(raw, 0.05, 0.02).collect()}
    n = len(rows)
    assert "Intro" in got and 300 - 0.02 * n <= got["Intro"] <= 300
    assert all(t == "Intro" for t in got)
