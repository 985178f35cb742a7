"""Jobs on track features and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from setlist import workspace
from setlist.jobs import inputs
from setlist.plans import analyses, features


def log_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised log popularity, minutes and staying index per clean track."""
    return features.log_standardize(inputs.clean_catalog_once(spark, tables_dir))


def _standardized_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The z features checkpointed to the shared folder, so fitting and scoring read them once."""
    workspace.shared_dir(spark)
    return log_standardize(spark, tables_dir).checkpoint()


def pca_features(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    """Clean tracks projected on the first ``k`` principal components of their z features."""
    return features.pca_features(_standardized_once(spark, tables_dir), k)


def popularity_linear_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of popularity on track traits; the model is saved alongside."""
    path = workspace.job_dir(spark, "popularity_linear_model")
    clean = inputs.clean_catalog_once(spark, tables_dir)
    return features.popularity_linear_model(clean, model_path=f"{path}/model")


def hit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit predictions for every clean track from a model trained on the rest of the split."""
    clean = inputs.clean_catalog_once(spark, tables_dir)
    path = workspace.job_dir(spark, "hit_classifier")
    return features.hit_classifier(clean, analyses.hit_threshold(clean), model_path=f"{path}/model")


def track_feature_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """K-means cluster of every clean track on its standardised features."""
    return features.track_feature_clusters(_standardized_once(spark, tables_dir), k)
