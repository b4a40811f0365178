"""Delivery times, phase durations, bottlenecks and SLA compliance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from recadero import domain
from recadero.analytics.lifecycle import (
    delivery_duration_micros,
    last_event_time,
    phase_durations,
    requests_with_outcome,
    with_origin_city,
)
from recadero.domain import MAX_DELIVERY_HOURS, MAX_PHASE_HOURS
from recadero.functions.temporal import (
    MICROS_PER_HOUR,
    micros_to_hours,
    instant,
    micros_between,
    month_start,
    within_hours,
)
from recadero.operators.quantiles import percentile, with_value_ranks
from recadero.operators.reshape import top_n
from recadero.operators.sizing import broadcast_if_small
from recadero.session import materialize
from recadero.warehouse.model import EVENT_TIME, SERVICE_ID, STATE_KEY, STATE_NAME
from recadero.warehouse.star import StarSchema, StarLocation, open_star

# The quantile sketch's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def avg_delivery_hours(
    spark: SparkSession, source: StarLocation, *, max_hours: float = MAX_DELIVERY_HOURS
) -> DataFrame:
    """Return the mean hours from a service's first event to completion; null if none finished."""
    star = open_star(spark, source)
    services = star.per_service(
        star.events_in(), delivery_duration_micros(max_hours).alias("micros")
    )
    return services.agg(
        micros_to_hours(avg("micros")).alias("Tiempo_Promedio_Total_Horas")
    )


def service_delivery_times(
    spark: SparkSession, source: StarLocation, *, max_hours: float = MAX_DELIVERY_HOURS
) -> DataFrame:
    """Return each finished service's start, end and hours, flagging outliers that means exclude."""
    star = open_star(spark, source)
    services = star.per_service(
        star.events_in(),
        F.min(EVENT_TIME).alias("started_at"),
        last_event_time(domain.FINISHED).alias("closed_at"),
    )
    duration = micros_between(col("started_at"), col("closed_at"))
    return services.dropna(subset="closed_at").withColumns(
        {
            "hours": micros_to_hours(duration),
            "is_outlier": ~within_hours(duration, max_hours),
        }
    )


def stalled_services(
    spark: SparkSession,
    source: StarLocation,
    *,
    idle_hours: float = 24.0,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return open services that have been idle for at least ``idle_hours``, for dispatch follow-up.

    The reference time is ``as_of``, which defaults to the latest event time across all services.
    A finished or cancelled event closes a service, even without a valid timestamp, unless it is
    known to occur after ``as_of``. Idle time is measured from the last timestamped event in a known
    state; services with no such event are excluded.
    """
    star = open_star(spark, source)
    is_future = lit(False) if as_of is None else col(EVENT_TIME) > instant(as_of)
    is_terminal = col(STATE_NAME).isin(
        domain.FINISHED, domain.CANCELLED
    ) & ~is_future.eqNullSafe(True)
    is_past = col(EVENT_TIME).isNotNull() & ~is_future
    services = star.per_service(
        star.events_in(),
        F.max(when(is_past, struct(EVENT_TIME, STATE_KEY, STATE_NAME))).alias("latest"),
        count_if(is_terminal).alias("endings"),
    )
    if as_of is None:
        services = materialize(services)
        reference_time = services.agg(F.max(col("latest")[EVENT_TIME])).scalar()
    else:
        reference_time = instant(as_of)
    last_event_at = col("latest")[EVENT_TIME]
    return (
        services.filter(col("endings") == 0)
        .select(
            col(SERVICE_ID).alias("servicio_id"),
            col("latest")[STATE_NAME].alias("state_name"),
            last_event_at.alias("last_event_at"),
            micros_to_hours(micros_between(last_event_at, reference_time)).alias(
                "idle_hours"
            ),
        )
        .filter(col("idle_hours") >= idle_hours)
    )


def phase_delays(
    spark: SparkSession, source: StarLocation, *, max_hours: float = MAX_PHASE_HOURS
) -> DataFrame:
    """Return the mean duration of each phase (state transition), slowest first."""
    mean_durations = _mean_phase_durations(open_star(spark, source), max_hours)
    return mean_durations.orderBy(desc("Tiempo_Promedio_Horas"), "Fase")


def slowest_phases(
    spark: SparkSession,
    source: StarLocation,
    *,
    limit: int = 10,
    max_hours: float = MAX_PHASE_HOURS,
) -> DataFrame:
    """Return the phases with the longest mean duration."""
    mean_durations = _mean_phase_durations(open_star(spark, source), max_hours)
    return top_n(mean_durations, "Tiempo_Promedio_Horas", limit, "Fase")


def approx_phase_percentiles(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Estimate the p50, p90 and p99 duration of each phase using a compact quantile sketch."""
    percentiles = (50, 90, 99)
    approx_quantiles = percentile_approx(
        "micros", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        phase_durations(open_star(spark, source))
        .groupBy("Fase")
        .agg(count("*").alias("pairs"), approx_quantiles.alias("waits"))
        .select(
            "Fase",
            "pairs",
            *(
                micros_to_hours(col("waits")[i]).alias(f"p{p}_hours")
                for i, p in enumerate(percentiles)
            ),
        )
    )


def city_bottlenecks(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Rank phases by total duration within each origin city."""
    star = open_star(spark, source)
    durations = with_origin_city(star, phase_durations(star, keys=["Sede_Origen_Key"]))
    durations = materialize(durations.select("ciudad_id", "Fase", "micros", SERVICE_ID))
    phase_stats = (
        with_value_ranks(durations, ["ciudad_id", "Fase"], "micros", SERVICE_ID)
        .groupBy("ciudad_id", "Fase")
        .agg(
            count("*").alias("pairs"),
            # Sum as decimal: a bigint would overflow at about 2.5 billion hours.
            F.sum(col("micros").cast("decimal(20, 0)")).alias("total"),
            percentile("micros", 90).alias("p90"),
        )
    )
    city_window = Window.partitionBy("ciudad_id")
    total_micros = col("total").cast("double")
    return phase_stats.select(
        "ciudad_id",
        "Fase",
        "pairs",
        micros_to_hours(total_micros / col("pairs")).alias("mean_hours"),
        micros_to_hours(col("p90")).alias("p90_hours"),
        try_divide(total_micros, F.sum("total").over(city_window).cast("double")).alias(
            "time_share"
        ),
        row_number()
        .over(city_window.orderBy(desc("total"), "Fase"))
        .alias("phase_rank"),
    )


def promised_time_compliance(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Compute the on-time delivery rate by request month and urgency category.

    The SLA is under one hour for high urgency, at most three hours for medium and same day for low.
    """
    star = open_star(spark, source)
    requested_at = col("requested_at")
    delivered_at = col("outcome_at")
    duration = micros_between(requested_at, delivered_at)
    urgency = col("Categoria_Urgencia")
    is_on_time = (
        when(urgency == domain.HIGH_URGENCY, duration < MICROS_PER_HOUR)
        .when(urgency == domain.MEDIUM_URGENCY, duration <= 3 * MICROS_PER_HOUR)
        .otherwise(delivered_at.cast("date") == requested_at.cast("date"))
    )
    return (
        requests_with_outcome(star, [domain.DELIVERED], keys=["Urgencia_Servicio_Key"])
        .join(broadcast_if_small(star.urgency), "Urgencia_Servicio_Key")
        .groupBy(month_start(requested_at).alias("request_month"), urgency)
        .agg(
            count("*").alias("services"),
            count(delivered_at).alias("delivered"),
            count_if(is_on_time).alias("on_time"),
        )
        .withColumn("on_time_rate", try_divide("on_time", "delivered"))
    )


def _mean_phase_durations(star: StarSchema, max_hours: float) -> DataFrame:
    mean_hours = micros_to_hours(avg("micros")).alias("Tiempo_Promedio_Horas")
    return phase_durations(star, max_hours=max_hours).groupBy("Fase").agg(mean_hours)
