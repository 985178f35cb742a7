"""Models agree with direct NumPy computations on the same rows, and classifiers beat chance on held-out rows."""

import numpy as np
from pyspark.sql import functions as F

from compare import scale_dir
from setlist.jobs import analyses, inputs, models
from setlist.plans import features


def test_pca_matches_numpy(spark, data_root):
    d = scale_dir("sf0.01")
    z = models.log_standardize(spark, d).dropna(subset=list(features.Z_COLUMNS)).toPandas().sort_values("track_name", na_position="first")
    pcs = models.pca_features(spark, d).toPandas().sort_values("track_name", na_position="first")
    x = z[list(features.Z_COLUMNS)].to_numpy()
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    for j in range(2):
        if top[np.argmax(np.abs(top[:, j])), j] < 0:
            top[:, j] *= -1
    expected = x @ top
    assert np.allclose(pcs[["pc1", "pc2"]].to_numpy(), expected, atol=1e-6)
    assert abs(np.corrcoef(expected.T)[0, 1]) < 1e-6 and expected[:, 0].var() >= expected[:, 1].var()


def test_standardized_columns_have_unit_scale(spark, data_root):
    z = models.log_standardize(spark, scale_dir("sf0.01")).toPandas()
    for c in features.Z_COLUMNS:
        assert abs(z[c].mean()) < 1e-9 and abs(z[c].std(ddof=1) - 1) < 1e-9


def test_linear_model_matches_least_squares(spark, data_root):
    clean = inputs.clean_catalog(spark, scale_dir("sf0.01"))
    got = {r.term: r.coefficient for r in features.popularity_linear_model(clean).collect()}
    rows = features.model_rows(clean).toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(features.MODEL_TERMS[1:])].to_numpy()])
    if np.linalg.matrix_rank(x) < x.shape[1]:
        assert all(v is None for v in got.values())
        return
    beta, *_ = np.linalg.lstsq(x, rows["label"].to_numpy(), rcond=None)
    assert np.allclose([got[t] for t in features.MODEL_TERMS], beta, rtol=1e-6, atol=1e-6)


def test_linear_model_without_unique_minimiser_is_null(spark):
    # Made-up rows where "explicit" never varies, so it is collinear with the intercept.
    rows = [("a", "album", f"t{i}", "2020", 2020, 10 + i, 100000 + 7 * i * i, False, 1, 1, 5 - i % 3, 1.0) for i in range(20)]
    from setlist import schemas

    clean = spark.createDataFrame(rows, schemas.TRACKS)
    got = features.popularity_linear_model(clean).collect()
    assert [r.term for r in got] == list(features.MODEL_TERMS)
    assert all(r.coefficient is None for r in got)


def test_hit_classifier_beats_chance_on_held_out_rows(spark, data_root):
    out = models.hit_classifier(spark, scale_dir("sf0.01")).cache()
    clean = inputs.clean_catalog(spark, scale_dir("sf0.01"))
    scored = clean.filter(F.col("popularity").isNotNull() & F.col("duration_ms").isNotNull()).count()
    assert out.count() == scored
    assert out.filter("holdout").count() > 0
    assert out.first().holdout_auc > 0.6
    threshold = clean.select(F.percentile("popularity", 0.9)).first()[0]
    labels = clean.select("track_name", (F.col("popularity") >= threshold).alias("want"))
    joined = out.join(labels, out.track_name.eqNullSafe(labels.track_name))
    assert joined.filter(F.col("is_hit") != F.col("want")).count() == 0


def test_clusters_cover_every_track(spark, data_root):
    d = scale_dir("sf0.01")
    clusters = models.track_feature_clusters(spark, d).cache()
    assert clusters.count() == models.log_standardize(spark, d).dropna(subset=list(features.Z_COLUMNS)).count()
    assert clusters.select("cluster").distinct().count() == 4
    summary = features.cluster_summary(clusters, inputs.clean_catalog(spark, d)).collect()
    assert sum(r.tracks for r in summary) == clusters.count()


def test_decay_fit_matches_numpy(spark, data_root):
    clean = inputs.clean_catalog(spark, scale_dir("sf0.01")).filter(F.col("popularity").isNotNull())
    got = {r.artist: r for r in analyses.popularity_decay_fit(spark, scale_dir("sf0.01")).collect()}
    pdf = clean.select("artist", "popularity", "song_age_years").toPandas()
    for artist, g in pdf.groupby("artist"):
        x, y = g["song_age_years"].to_numpy(float), np.log1p(g["popularity"].to_numpy(float))
        if len(g) < 2 or np.all(x == x[0]):
            assert got[artist].decay is None
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert abs(got[artist].decay + slope) < 1e-9 and abs(got[artist].intercept - intercept) < 1e-9
