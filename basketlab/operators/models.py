"""Models: basket-size random forest and store k-means, built with ``pyspark.ml``.

Training and scoring run on the executors; only model parameters (trees,
centres) live on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOREST_FEATURES = ["store_alias", "monthnum", "num_deals"]
CATEGORICAL = ["store_alias", "monthnum"]


def forest_rows(training: DataFrame) -> DataFrame:
    """Training rows with label and every feature present."""
    cond = F.col("basket_size").isNotNull()
    for c in FOREST_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return training.where(cond).withColumn("label", F.col("basket_size").cast("double"))


def fit_basket_size_forest(rows: DataFrame, num_trees: int = 3, max_depth: int = 4, seed: int = 32) -> PipelineModel:
    """Random-forest regression of basket size on store and month (categorical) and deal count.

    Categories come from the data through ``StringIndexer``; ``maxBins`` is
    sized from the largest category count so every category gets its own bin.
    """
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in CATEGORICAL
    ]
    cats = rows.agg(*[F.count_distinct(c).alias(c) for c in CATEGORICAL]).first()
    max_bins = max(32, max(int(cats[c]) for c in CATEGORICAL) + 2)
    assembler = VectorAssembler(inputCols=[f"{c}_idx" for c in CATEGORICAL] + ["num_deals"], outputCol="features")
    forest = RandomForestRegressor(
        labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed, maxBins=max_bins
    )
    return Pipeline(stages=[*indexers, assembler, forest]).fit(rows.select("label", *FOREST_FEATURES))


def score_basket_size(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with the forest's ``prediction``."""
    scored = model.transform(df)
    return scored.drop("features", *[f"{c}_idx" for c in CATEGORICAL])


def store_points(features: DataFrame) -> DataFrame:
    """Stores with a non-NULL feature array, as ml vectors in ``features_vec``."""
    return features.where(F.col("features").isNotNull()).withColumn("features_vec", array_to_vector("features"))


def fit_store_clusters(points: DataFrame, k: int = 4, max_iter: int = 10, seed: int = 0) -> KMeansModel:
    """K-means with random initial centres on ``features_vec`` (Euclidean distance)."""
    km = KMeans(k=k, maxIter=max_iter, initMode="random", seed=seed, featuresCol="features_vec",
                predictionCol="cluster_id")
    return km.fit(points)


def centres_table(model: KMeansModel, spark) -> DataFrame:
    """The fitted centres as ``(cluster_id, lighting, snowthrower, golf)``; at most k small rows."""
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "cluster_id int, lighting double, snowthrower double, golf double")


def assign_clusters(model: KMeansModel, features: DataFrame) -> DataFrame:
    """Every store with its nearest centre: ``(store_id, cluster_id, centre_*)``; NULL vectors get NULLs."""
    spark = features.sparkSession
    scored = model.transform(store_points(features)).select("store_id", F.col("cluster_id").cast("int"))
    centres = centres_table(model, spark).select(
        "cluster_id",
        F.col("lighting").alias("centre_lighting"),
        F.col("snowthrower").alias("centre_snowthrower"),
        F.col("golf").alias("centre_golf"),
    )
    labelled = scored.join(F.broadcast(centres), "cluster_id")
    return features.select("store_id").join(labelled, "store_id", "left").select(
        "store_id", "cluster_id", "centre_lighting", "centre_snowthrower", "centre_golf"
    )


def cluster_sizes(model: KMeansModel, features: DataFrame) -> DataFrame:
    """Centres with the number of points nearest to each: ``(cluster_id, lighting, snowthrower, golf, stores)``."""
    spark = features.sparkSession
    counts = model.transform(store_points(features)).groupBy(F.col("cluster_id").cast("int").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("stores")
    )
    return centres_table(model, spark).join(counts, "cluster_id", "left").select(
        "cluster_id", "lighting", "snowthrower", "golf", F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores")
    )


def score_point(model: KMeansModel, spark, lighting: float, snowthrower: float, golf: float) -> DataFrame:
    """Assign one new store's counts to its nearest fitted centre."""
    point = spark.createDataFrame(
        [(float(lighting), float(snowthrower), float(golf))],
        "lighting_count double, snowthrower_count double, golf_count double",
    )
    feats = point.withColumn("features_vec", array_to_vector(F.array("lighting_count", "snowthrower_count", "golf_count")))
    scored = model.transform(feats).withColumn("cluster_id", F.col("cluster_id").cast("int"))
    centres = centres_table(model, spark).select(
        "cluster_id",
        F.col("lighting").alias("centre_lighting"),
        F.col("snowthrower").alias("centre_snowthrower"),
        F.col("golf").alias("centre_golf"),
    )
    return scored.join(F.broadcast(centres), "cluster_id").select(
        "lighting_count", "snowthrower_count", "golf_count", "cluster_id",
        "centre_lighting", "centre_snowthrower", "centre_golf",
    )


__all__ = [
    "assign_clusters",
    "cluster_profiles",
    "centres_table",
    "cluster_sizes",
    "fit_basket_size_forest",
    "fit_store_clusters",
    "forest_rows",
    "score_basket_size",
    "score_point",
    "store_points",
]


def cluster_profiles(assigned: DataFrame, features: DataFrame) -> DataFrame:
    """Per cluster: stores and the mean of each department count, to label clusters.

    ``assigned`` is :func:`assign_clusters` output and ``features`` the
    department features; stores without a cluster are left out.
    """
    points = features.where(F.col("features").isNotNull()).select(
        "store_id",
        F.col("features")[0].alias("lighting"),
        F.col("features")[1].alias("snowthrower"),
        F.col("features")[2].alias("golf"),
    )
    joined = assigned.where(F.col("cluster_id").isNotNull()).select("store_id", "cluster_id").join(points, "store_id")
    return joined.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("stores"),
        F.avg("lighting").alias("mean_lighting"),
        F.avg("snowthrower").alias("mean_snowthrower"),
        F.avg("golf").alias("mean_golf"),
    )
