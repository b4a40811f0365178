"""Client segmentation by order timing and urgency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, hour, lit, sqrt

from recadero.analytics.lifecycle import requests
from recadero.domain import DAY_PARTS, HIGH_URGENCY, MEDIUM_URGENCY
from recadero.functions.classify import day_part
from recadero.functions.temporal import is_weekend
from recadero.models import fitting
from recadero.operators.joins import join_code_tables
from recadero.session import materialize, map_concurrently
from recadero.sources.targets import Target, overwrite_table
from recadero.warehouse.star import StarSchema, StarLocation, open_star

CLUSTERS = "client_clusters"

# Each feature is a fraction of a client's requests. The first four follow the order of DAY_PARTS.
PROFILE_FEATURES = (
    "small_hours",
    "morning",
    "afternoon",
    "evening",
    "weekend",
    "high",
    "medium",
)

# K-means converges to a local optimum, so run it with several seeds and keep the best model.
NUM_RESTARTS = 4


def client_usage_clusters(
    spark: SparkSession,
    source: StarLocation,
    target: Target = None,
    *,
    clusters: int = 4,
) -> DataFrame:
    """Cluster clients that have requests by usage profile, and write each cluster's centroid."""
    profiles = materialize(usage_profiles(open_star(spark, source)))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster", lit(0))
    else:
        features_df = VectorAssembler(
            inputCols=PROFILE_FEATURES, outputCol="features"
        ).transform(profiles)
        assignments = _fit_best_k_means(features_df, clusters).transform(features_df)

    centroids = assignments.groupBy("cluster").agg(
        count("*").alias("clients"),
        *(avg(feature).alias(f"mean_{feature}") for feature in PROFILE_FEATURES),
    )
    distance = sqrt(
        sum(
            (col(feature) - col(f"mean_{feature}")) ** 2 for feature in PROFILE_FEATURES
        )
    )
    return join_code_tables(
        assignments, overwrite_table(spark, target, CLUSTERS, centroids)
    ).select("cliente_id", "requests", "cluster", distance.alias("distance"))


def usage_profiles(star: StarSchema) -> DataFrame:
    """Return the request count and ``PROFILE_FEATURES`` of each known client that has requests."""
    counts = (
        join_code_tables(
            requests(star, keys=["Cliente_Key", "Urgencia_Servicio_Key"]), star.urgency
        )
        .groupBy("Cliente_Key")
        .agg(
            count("*").alias("requests"),
            *(
                count_if(indicator).alias(feature)
                for feature, indicator in zip(PROFILE_FEATURES, _profile_indicators())
            ),
        )
    )
    return counts.join(star.client, "Cliente_Key").select(
        col("Cliente_ID_Operacional").alias("cliente_id"),
        "requests",
        *(
            (col(feature) / col("requests")).alias(feature)
            for feature in PROFILE_FEATURES
        ),
    )


def _profile_indicators() -> list[Column]:
    return [
        *(day_part(hour("requested_at")) == part for part in DAY_PARTS),
        is_weekend(col("requested_at")),
        *(
            col("Categoria_Urgencia") == urgency
            for urgency in (HIGH_URGENCY, MEDIUM_URGENCY)
        ),
    ]


def _fit_best_k_means(features_df: DataFrame, clusters: int) -> KMeansModel:
    def fit_with_seed(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(k=clusters, seed=seed, initSteps=clusters, solver="row")
        model = (
            k_means.setMaxIter(fitting.ITERATION_LIMIT)
            .setPredictionCol("cluster")
            .fit(features_df)
        )
        fitting.report_convergence(f"k-means from start {seed}", model.summary.numIter)
        return model

    models = map_concurrently(
        features_df.sparkSession, fit_with_seed, range(NUM_RESTARTS)
    )
    return min(models, key=lambda model: model.summary.trainingCost)
