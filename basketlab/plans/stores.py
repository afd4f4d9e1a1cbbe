"""Point-of-sale and store jobs: preparation, basket sizes, deal counts and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlab.operators import models, stores
from basketlab.session import checkpoint, fresh_dir
from basketlab.sources.tables import read_table

# Counts of the new store scored against the fitted clusters.
NEW_STORE_COUNTS = (651.0, 4.0, 899.0)
# The single point scored by the fitted forest: store alias, month, deal count.
FOREST_PROBE = (1, 11, 110)


def _pos(spark, data_dir):
    return read_table(spark, data_dir, "pos_lines")


def prepare_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.prepare_pos(_pos(spark, data_dir))


def pos_basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.basket_sizes(_pos(spark, data_dir))


def store_deal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.store_deal_counts(_pos(spark, data_dir))


def basket_size_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return stores.training_table(_pos(spark, data_dir))


def basket_size_forest(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the basket-size forest, save it, score one probe point and score the training rows."""
    rows = checkpoint(models.forest_rows(stores.training_table(_pos(spark, data_dir))))
    model = models.fit_basket_size_forest(rows)
    path = model_dir or fresh_dir(spark, "basket_size_forest")
    model.write().overwrite().save(f"{path}/model")
    # The probe point's prediction is kept next to the model as a quick check of a reload.
    alias, month, deals = FOREST_PROBE
    probe = spark.createDataFrame([(alias, month, deals)], "store_alias int, monthnum int, num_deals bigint")
    models.score_basket_size(model, probe).write.mode("overwrite").parquet(f"{path}/probe")
    scored = models.score_basket_size(model, rows)
    return scored.select("pos_transaction_id", "store_id", "date", "basket_size", "prediction")


def _departments(spark, data_dir):
    return stores.department_features(read_table(spark, data_dir, "store_departments"))


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departments(spark, data_dir)


def store_clusters(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit k-means on the stores, save the model, and label every store with its cluster."""
    feats = checkpoint(_departments(spark, data_dir))
    model = models.fit_store_clusters(models.store_points(feats))
    model.write().overwrite().save(model_dir or fresh_dir(spark, "store_clusters"))
    return models.assign_clusters(model, feats)


def store_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = checkpoint(_departments(spark, data_dir))
    model = models.fit_store_clusters(models.store_points(feats))
    return models.cluster_sizes(model, feats)


def score_new_store(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = checkpoint(_departments(spark, data_dir))
    model = models.fit_store_clusters(models.store_points(feats))
    return models.score_point(model, spark, *NEW_STORE_COUNTS)


def store_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the store clusters and report each cluster's size and mean department counts."""
    feats = checkpoint(_departments(spark, data_dir))
    model = models.fit_store_clusters(models.store_points(feats))
    return models.cluster_profiles(models.assign_clusters(model, feats), feats)
