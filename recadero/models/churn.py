"""Churn prediction for active clients.

A client is *active* on a date if it made a request in the preceding year, and *churns* (``lapsed``)
if it makes none in the following quarter. The model is trained on earlier snapshot dates whose
label window has closed, using point-in-time features as of each snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from recadero.analytics.lifecycle import first_event_time, requests
from recadero.domain import CANCELLED, DELIVERED
from recadero.functions.temporal import hours_between, instant
from recadero.models import fitting
from recadero.models.dispatch import predict_risk
from recadero.session import materialize
from recadero.sources.operational import SourceLocation, Sources, open_sources
from recadero.sources.targets import Target, open_target
from recadero.warehouse.model import SERVICE_ID
from recadero.warehouse.star import LiveStarSchema

CHURN_MODEL = "client_churn_model"
DEFAULT_CUTOFF = date(2025, 10, 1)
HISTORY_DAYS, HORIZON_DAYS = 365, 90

# Training snapshots are taken this many days before the cutoff.
TRAINING_OFFSET_DAYS = tuple(range(HORIZON_DAYS, HORIZON_DAYS + HISTORY_DAYS, 60))

_LOOKBACK_DAYS = (14, 30, 60, 90, 180)
# Ridge (L2) penalty, expressed as a number of uninformative pseudo-observations.
_PRIOR_CLIENTS = 5
_NON_FEATURE_COLUMNS = ["cliente_id", "moment", "requests", "lapsed"]


def client_churn_model(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Train a churn model on data before ``cutoff`` and score the clients active on that date.

    ``lapsed`` is the observed outcome and is not used to compute ``risk``. If there is no training
    data, no model is saved and every risk is 0.5.
    """
    training_dates = [
        cutoff - timedelta(days=offset) for offset in TRAINING_OFFSET_DAYS
    ]
    features_df = materialize(
        build_churn_features(open_sources(spark, source), [cutoff, *training_dates])
    )
    is_at_cutoff = col("moment") == instant(cutoff)
    if (model := _train(features_df.filter(~is_at_cutoff))) is None:
        scored_df = features_df.filter(is_at_cutoff).withColumn("risk", lit(0.5))
    else:
        saved_model = fitting.save_model(
            open_target(spark, target, "models"), CHURN_MODEL, model
        )
        scored_df = predict_risk(saved_model, features_df.filter(is_at_cutoff))
    return scored_df.select("cliente_id", "requests", "lapsed", "risk")


def score_clients(
    spark: SparkSession,
    source: SourceLocation,
    target: Target,
    *,
    day: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Score the clients active on ``day`` with the churn model saved at ``target``."""
    model = fitting.load_model(spark, target, CHURN_MODEL)
    features_df = build_churn_features(open_sources(spark, source), [day])
    return predict_risk(model, features_df).select("cliente_id", "requests", "risk")


def build_churn_features(sources: Sources, snapshot_dates: Sequence[date]) -> DataFrame:
    """Build the churn label and features for each known client active at each snapshot ``moment``."""
    first_incidents = sources.incidents.groupBy(
        col("servicio_id").alias(SERVICE_ID)
    ).agg(F.min("fecha_novedad").alias("troubled_at"))
    services = requests(
        LiveStarSchema(sources),
        first_event_time(DELIVERED).alias("delivered_at"),
        first_event_time(CANCELLED).alias("cancelled_at"),
        keys=["cliente_id"],
    )
    requested_at = col("requested_at")
    snapshot_at = col("moment")
    is_past = requested_at < snapshot_at
    age_days = hours_between(requested_at, snapshot_at) / 24

    def is_before_snapshot(timestamp_col: str) -> Column:
        return is_past & (col(timestamp_col) < snapshot_at)

    def event_rate(timestamp_col: str) -> Column:
        return count_if(is_before_snapshot(timestamp_col)) / (count_if(is_past) + 1)

    delivery_hours = greatest(
        hours_between(requested_at, col("delivered_at")), lit(0.0)
    )
    recency_days = F.min(when(is_past, age_days))
    tenure_days = F.max(when(is_past, age_days))
    # Expected number of requests since the last one, at the client's historical request rate.
    missed_requests = (
        recency_days * count_if(is_past) / (tenure_days - recency_days + HORIZON_DAYS)
    )
    features = {
        "volume": log1p(count_if(is_past)),
        **{
            f"volume_{n}": log1p(count_if(is_past & (age_days <= n)))
            for n in _LOOKBACK_DAYS
        },
        "silence": sqrt(recency_days),
        "tenure": sqrt(tenure_days),
        "missed": log1p(missed_requests),
        "troubled": event_rate("troubled_at"),
        "cancelled": event_rate("cancelled_at"),
        "slowness": zeroifnull(
            avg(when(is_before_snapshot("delivered_at"), log1p(delivery_hours)))
        ),
    }
    return (
        services.join(first_incidents, SERVICE_ID, "left")
        .withColumn("moment", explode(array(*map(instant, snapshot_dates))))
        .filter(requested_at >= snapshot_at - timedelta(days=HISTORY_DAYS))
        .filter(requested_at < snapshot_at + timedelta(days=HORIZON_DAYS))
        .groupBy("cliente_id", "moment")
        .agg(
            count_if(is_past).alias("requests"),
            bool_and(is_past).alias("lapsed"),
            *(feature.alias(name) for name, feature in features.items()),
        )
        .filter(col("requests") > 0)
        .join(sources.clients, "cliente_id", "left_semi")
    )


def _train(training_df: DataFrame) -> PipelineModel | None:
    if (row_count := training_df.count()) == 0:
        return None
    assembler = VectorAssembler(
        inputCols=training_df.drop(*_NON_FEATURE_COLUMNS).columns, outputCol="features"
    )
    classifier = LogisticRegression(
        family="binomial",
        regParam=_PRIOR_CLIENTS / row_count,
        tol=fitting.TOLERANCE,
        maxIter=fitting.ITERATION_LIMIT,
    )
    labelled_df = training_df.withColumn("label", col("lapsed").cast("double"))
    model = Pipeline(stages=[assembler, classifier]).fit(labelled_df)
    fitting.report_convergence(CHURN_MODEL, model.stages[-1].summary.totalIterations)
    return model
