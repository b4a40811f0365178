"""Dispatch-time predictions of each service's delivery time and incident risk.

Both models are ridge regressions on hashed categorical features. Feature hashing keeps the model
size fixed regardless of the number of clients and couriers, needs no vocabulary, and gives unseen
or missing values no effect, so every service gets a prediction.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.base import Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expm1, greatest, hour, least, lit, log1p

from recadero.analytics.incidents import with_incident_flag
from recadero.analytics.lifecycle import delivery_duration_micros, requests
from recadero.domain import MAX_DELIVERY_HOURS
from recadero.functions.temporal import micros_to_hours, instant, iso_weekday
from recadero.models import fitting
from recadero.models.fitting import load_model
from recadero.session import materialize
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse.model import SERVICE_ID
from recadero.warehouse.star import LiveStarSchema

DELIVERY_TIME_MODEL = "delivery_time_model"
INCIDENT_RISK_MODEL = "incident_risk_model"
DEFAULT_CUTOFF = date(2025, 7, 1)

FEATURES = (
    "tipo_servicio_id",
    "tipo_vehiculo_id",
    "cliente_id",
    "mensajero_id",
    "origin_city",
    "destination_city",
    "is_local",
    "hour",
    "weekday",
)
HASH_BUCKETS = 1 << 16

# Ridge penalty, expressed as the number of zero-effect pseudo-observations per category.
PRIOR_SERVICES = 10


def delivery_time_model(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a delivery time model on services requested before ``cutoff`` and score the rest.

    The label is log-transformed because a few services take a hundred times longer than usual.
    """
    actual_hours = micros_to_hours(delivery_duration_micros()).alias("actual_hours")
    services = build_dispatch_features(open_sources(spark, source), actual_hours)
    train_df, test_df = _split_by_cutoff(
        services.withColumn("label", log1p("actual_hours")), cutoff
    )
    store = open_target(spark, target, "models")
    model = _train(train_df, LinearRegression, store, DELIVERY_TIME_MODEL)
    scored_df = _score(model, predict_hours, test_df, "predicted_hours")
    return scored_df.select("servicio_id", "actual_hours", "predicted_hours")


def incident_risk_model(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train an incident risk model on services requested before ``cutoff`` and score the rest."""
    sources = open_sources(spark, source)
    services = with_incident_flag(build_dispatch_features(sources), sources.incidents)
    train_df, test_df = _split_by_cutoff(
        services.withColumn("label", col("had_incident").cast("double")), cutoff
    )
    store = open_target(spark, target, "models")
    model = _train(
        train_df, LogisticRegression, store, INCIDENT_RISK_MODEL, family="binomial"
    )
    return _score(model, predict_risk, test_df, "risk").select(
        "servicio_id", "had_incident", "risk"
    )


def score_services(
    spark: SparkSession,
    source: SourceLocation,
    target: Target,
    *,
    since: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score services requested on or after ``since`` with the two models saved at ``target``."""
    services = build_dispatch_features(open_sources(spark, source))
    services = services.filter(col("requested_at") >= instant(since))
    services = predict_hours(load_model(spark, target, DELIVERY_TIME_MODEL), services)
    services = predict_risk(load_model(spark, target, INCIDENT_RISK_MODEL), services)
    return services.select("servicio_id", "requested_at", "predicted_hours", "risk")


def build_dispatch_features(sources: Sources, *aggregates: Column) -> DataFrame:
    """Return each requested service's dispatch-time features, plus any event ``aggregates``."""
    star = LiveStarSchema(sources)
    header_columns = [
        "tipo_servicio_id",
        "tipo_vehiculo_id",
        "cliente_id",
        "mensajero_id",
    ]
    keys = [*header_columns, "Sede_Origen_Key", "Geografia_Destino_Key"]
    sites = star.site.select("Sede_Key", "Geografia_Key").toDF(
        "Sede_Origen_Key", "origin_city"
    )
    return star.lookup(
        requests(star, *aggregates, keys=keys), sites, "left"
    ).withColumns(
        {
            "servicio_id": col(SERVICE_ID),
            "destination_city": col("Geografia_Destino_Key"),
            "is_local": col("origin_city") == col("Geografia_Destino_Key"),
            "hour": hour("requested_at"),
            "weekday": iso_weekday(col("requested_at")),
        }
    )


def predict_hours(model: PipelineModel, services: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, clamped to the range of valid delivery times."""
    hours = least(greatest(expm1("prediction"), lit(0.0)), lit(MAX_DELIVERY_HOURS))
    return model.transform(services).select(
        *services.columns, hours.alias("predicted_hours")
    )


def predict_risk(model: PipelineModel, services: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of an incident."""
    risk = vector_to_array(col("probability"))[1]
    return model.transform(services).select(*services.columns, risk.alias("risk"))


def _split_by_cutoff(services: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    services = materialize(services)
    is_before_cutoff = col("requested_at") < instant(cutoff)
    return services.filter(
        is_before_cutoff & col("label").isNotNull()
    ), services.filter(~is_before_cutoff)


def _train(
    train_df: DataFrame,
    estimator_cls: type[Predictor],
    store: Store,
    name: str,
    **estimator_params: str,
) -> PipelineModel | None:
    """Fit and save a model, or return None if the training set is empty."""
    row_count = train_df.count()
    if row_count == 0:
        return None
    hasher = FeatureHasher(
        numFeatures=HASH_BUCKETS,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    estimator = estimator_cls(
        regParam=PRIOR_SERVICES / row_count,
        standardization=False,
        tol=fitting.TOLERANCE,
        maxIter=fitting.ITERATION_LIMIT,
        **estimator_params,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(train_df)
    fitting.report_convergence(name, model.stages[-1].summary.totalIterations)
    return fitting.save_model(store, name, model)


def _score(
    model: PipelineModel | None,
    predict: Callable[[PipelineModel, DataFrame], DataFrame],
    services: DataFrame,
    output_column: str,
) -> DataFrame:
    if model is None:
        return services.filter(lit(False)).withColumn(output_column, lit(0.0))
    return predict(model, services)
