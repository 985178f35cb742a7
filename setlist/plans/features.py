"""Track features and models: standardisation, PCA, a linear model of popularity,
a hit classifier and track clusters.

Model fitting uses ``pyspark.ml`` (distributed aggregation of the statistics
the fit needs); projections and predictions stay Column expressions or ML
transformers, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setlist.functions import text

Z_COLUMNS = ("z_popularity", "z_minutes", "z_staying")


def log_features(clean: DataFrame) -> DataFrame:
    """ln(1 + x) of popularity, minutes and staying index for rows with popularity and length."""
    rows = clean.filter(F.col("popularity").isNotNull() & F.col("duration_ms").isNotNull())
    return rows.select(
        "track_name",
        F.log1p(F.col("popularity").cast("double")).alias("f_popularity"),
        F.log1p(F.col("duration_ms") / F.lit(60000.0)).alias("f_minutes"),
        F.log1p(F.col("staying_index")).alias("f_staying"),
    )


_LOG_COLUMNS = ("f_popularity", "f_minutes", "f_staying")


def log_standardize(clean: DataFrame) -> DataFrame:
    """Z-scores of the log features.

    All means and sample deviations come from one aggregation, inlined as a
    single scalar subquery (a struct), so the input is scanned once for them.
    """
    feats = log_features(clean)
    moments = feats.select(
        F.struct(
            *[F.avg(c).alias(f"m_{c}") for c in _LOG_COLUMNS], *[F.stddev_samp(c).alias(f"s_{c}") for c in _LOG_COLUMNS]
        )
    ).scalar()
    out = [F.col("track_name")]
    for src, dst in zip(_LOG_COLUMNS, Z_COLUMNS):
        mean, sd = moments[f"m_{src}"], moments[f"s_{src}"]
        out.append(F.when(sd > 0, (F.col(src) - mean) / sd).alias(dst))
    return feats.select(*out)


def principal_components(z: DataFrame, k: int = 2) -> np.ndarray:
    """The top-``k`` principal axes (columns), each signed so its largest entry is positive."""
    vectors = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="v").transform(z)
    model = PCA(k=k, inputCol="v", outputCol="pc").fit(vectors)
    axes = model.pc.toArray().copy()
    for j in range(axes.shape[1]):
        if axes[np.argmax(np.abs(axes[:, j])), j] < 0:
            axes[:, j] = -axes[:, j]
    return axes


def pca_features(standardized: DataFrame, k: int = 2) -> DataFrame:
    """Each track's coordinates on the first ``k`` principal components of the z features."""
    z = standardized.dropna(subset=list(Z_COLUMNS))
    axes = principal_components(z, k)

    def project(j: int) -> Column:
        terms = [F.lit(float(axes[i, j])) * F.col(c) for i, c in enumerate(Z_COLUMNS)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total.alias(f"pc{j + 1}")

    return z.select("track_name", *[project(j) for j in range(k)])


# --- popularity linear model -----------------------------------------------------------

MODEL_TERMS = ("intercept", "song_age_years", "minutes", "explicit", "single")
_FEATURES = MODEL_TERMS[1:]


def model_rows(clean: DataFrame) -> DataFrame:
    rows = clean.filter(
        F.col("popularity").isNotNull() & F.col("duration_ms").isNotNull() & F.col("explicit").isNotNull()
    )
    return rows.select(
        F.col("popularity").cast("double").alias("label"),
        F.col("song_age_years").cast("double").alias("song_age_years"),
        (F.col("duration_ms") / F.lit(60000.0)).alias("minutes"),
        F.col("explicit").cast("double").alias("explicit"),
        F.coalesce((F.col("album_type") == F.lit("single")).cast("double"), F.lit(0.0)).alias("single"),
    )


def design_is_full_rank(rows: DataFrame) -> bool:
    """Whether [1, features] has full column rank, from its 5 x 5 Gram matrix.

    The Gram matrix is one aggregation pass; only its 25 numbers reach the driver.
    """
    cols = ["_one", *_FEATURES]
    with_one = rows.withColumn("_one", F.lit(1.0))
    sums = with_one.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}__{b}") for a in cols for b in cols]).first()
    if sums is None or sums[0] is None:
        return False
    gram = np.array([[sums[f"{a}__{b}"] for b in cols] for a in cols], dtype=float)
    n = gram[0, 0]
    if n < len(cols):
        return False
    return np.linalg.matrix_rank(gram, tol=1e-9 * max(1.0, np.abs(gram).max())) == len(cols)


def popularity_linear_model(clean: DataFrame, model_path: str | None = None) -> DataFrame:
    """Least-squares coefficients of popularity on age, minutes, explicit and single.

    Fitted with the normal-equation solver (exact, unregularised); the fitted
    model is saved to ``model_path`` when given.  A rank-deficient design has
    no unique minimiser, so every coefficient is then null.
    """
    spark = clean.sparkSession
    rows = model_rows(clean)
    coefficients: list[float | None] = [None] * len(MODEL_TERMS)
    if design_is_full_rank(rows):
        assembled = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(rows)
        model = LinearRegression(solver="normal", regParam=0.0, standardization=False, fitIntercept=True).fit(assembled)
        if model_path:
            model.write().save(model_path)
        coefficients = [float(model.intercept), *[float(c) for c in model.coefficients]]
    return spark.createDataFrame(list(zip(MODEL_TERMS, coefficients)), "term string, coefficient double")


# --- hit classifier ----------------------------------------------------------------------

CLASSIFIER_FEATURES = ("minutes", "song_age_years", "explicit", "collab", "single")


def classifier_rows(clean: DataFrame, threshold: Column) -> DataFrame:
    """Label (hit or not) and features for rows with popularity and length."""
    rows = clean.filter(F.col("popularity").isNotNull() & F.col("duration_ms").isNotNull())
    return rows.select(
        "track_name",
        (F.col("popularity") >= threshold).cast("double").alias("label"),
        (F.col("duration_ms") / F.lit(60000.0)).alias("minutes"),
        F.col("song_age_years").cast("double").alias("song_age_years"),
        F.coalesce(F.col("explicit").cast("double"), F.lit(0.0)).alias("explicit"),
        F.coalesce(text.is_collab("track_name").cast("double"), F.lit(0.0)).alias("collab"),
        F.coalesce((F.col("album_type") == F.lit("single")).cast("double"), F.lit(0.0)).alias("single"),
        F.xxhash64("track_name").alias("_h"),
    )


def hit_classifier(clean: DataFrame, threshold: Column, holdout_share: float = 0.25, model_path: str | None = None) -> DataFrame:
    """Logistic regression of hit on track traits, judged on a held-out split.

    The split is a hash of the title, so it is deterministic and independent
    of partitioning.  Every track is scored; ``holdout`` marks the tracks the
    model did not see, and ``holdout_auc`` is the area under the ROC curve on
    them.
    """
    rows = classifier_rows(clean, threshold).withColumn(
        "holdout", F.pmod(F.col("_h"), F.lit(1000)) < F.lit(int(holdout_share * 1000))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0),
        ]
    )
    model = pipeline.fit(rows.filter(~F.col("holdout")))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        scored.filter(F.col("holdout"))
    )
    return scored.select(
        "track_name",
        "holdout",
        F.col("label").cast("boolean").alias("is_hit"),
        vector_to_array("probability")[1].alias("hit_probability"),
        F.col("prediction").cast("boolean").alias("predicted_hit"),
        F.lit(float(auc)).alias("holdout_auc"),
    )


# --- track clusters ------------------------------------------------------------------------

def track_feature_clusters(standardized: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of tracks on the z features; one row per track with its cluster."""
    z = standardized.dropna(subset=list(Z_COLUMNS))
    vectors = VectorAssembler(inputCols=list(Z_COLUMNS), outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return model.transform(vectors).select("track_name", F.col("cluster").cast("bigint").alias("cluster"), *Z_COLUMNS)


def cluster_summary(clusters: DataFrame, clean: DataFrame, by: Sequence[str] = ("cluster",)) -> DataFrame:
    """Size, mean z features and number of artists per cluster."""
    labels = clean.select(F.col("track_name").alias("_title"), "artist")
    joined = clusters.join(labels, clusters["track_name"].eqNullSafe(labels["_title"]))
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count_distinct("artist").alias("artists"),
        *[F.avg(c).alias(f"mean_{c}") for c in Z_COLUMNS],
    )
