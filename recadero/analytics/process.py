"""Process mining: observed state transitions and their conformance to the expected flow."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    count_if,
    date_sub,
    greatest,
    lit,
    posexplode,
    sort_array,
    when,
)

from recadero.analytics.lifecycle import (
    PHASE_SEPARATOR,
    requests,
    requests_with_outcome,
    pivot_state_events,
)
from recadero.domain import (
    BEFORE_FIRST_STATE,
    CANCELLED,
    FINISHED,
    MAIN_FLOW,
    MAX_PHASE_HOURS,
    Calendar,
)
from recadero.functions.classify import flow_position
from recadero.functions.sets import bitset_contains, bitset_size, bitset_agg
from recadero.functions.temporal import hours_between, month_start
from recadero.operators.eventlog import transition_times
from recadero.operators.joins import join_code_tables
from recadero.operators.markov import compute_absorption
from recadero.operators.reshape import grand_total
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import (
    previous,
    exclusive_running_sum,
    with_lag,
    with_window_aggregates,
)
from recadero.sources.operational import SourceLocation, open_sources
from recadero.warehouse.model import (
    EVENT_ID,
    EVENT_TIME,
    FACT_KEY,
    SERVICE_ID,
    STATE_KEY,
    STATE_NAME,
)
from recadero.warehouse.star import LiveStarSchema, StarLocation, open_star


def state_transitions(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """List every event with the state and timestamp of the previous event in process order."""
    star = LiveStarSchema(open_sources(spark, source))
    # Join state names after the shuffle so that only numeric columns are shuffled.
    events = star.events_in().drop(STATE_NAME)
    state_names = star.state.select(STATE_KEY, STATE_NAME)
    slices = GroupSlices(events, [SERVICE_ID], [STATE_KEY, EVENT_TIME, FACT_KEY])
    transitions = star.per_event(
        with_lag(events, slices, STATE_KEY, EVENT_TIME), slices
    )
    transitions = transitions.withColumn("from_key", previous(STATE_KEY))
    with_names = join_code_tables(
        transitions, state_names, state_names.toDF("from_key", "from_name")
    )
    prev_state = when(col("from_key").isNull(), BEFORE_FIRST_STATE).otherwise(
        col("from_name")
    )
    return with_names.select(
        col(FACT_KEY).alias(EVENT_ID),
        SERVICE_ID,
        prev_state.alias("Estado_Anterior"),
        STATE_NAME,
        previous(EVENT_TIME).alias("Timestamp_Anterior"),
        EVENT_TIME,
        hours_between(previous(EVENT_TIME), col(EVENT_TIME)).alias("Duracion_Horas"),
    )


def process_variants(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count services per process variant: the sequence of states ordered by first visit."""
    services, visits = pivot_state_events(
        open_star(spark, source), first_at=f"min({EVENT_TIME})"
    )
    state_names = sort_array(array(*visits))["name"]
    # A service with no timestamped visit to a named state has only null names and is not counted.
    variants = (
        services.select(state_names.alias("names"))
        .groupBy(array_join("names", PHASE_SEPARATOR).alias("variant"))
        .agg(F.count(array_max("names")).alias("services"))
        .filter(col("services") > 0)
    )
    return variants.withColumn(
        "share", col("services") / grand_total(variants, "services")
    )


def process_conformance(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Check each service against the main flow for skipped, repeated and backward steps."""
    star = open_star(spark, source)
    events = star.events_in(*MAIN_FLOW).withColumn(
        "place", flow_position(col(STATE_NAME))
    )
    slices = GroupSlices(events, [SERVICE_ID], [EVENT_TIME, "place", FACT_KEY])
    # Null timestamps sort first. Mask those events, as a filter would parse every timestamp twice.
    position = when(col(EVENT_TIME).isNotNull(), col("place"))
    is_backward = previous(EVENT_TIME).isNotNull() & (position < previous("place"))
    max_position = F.max(position)
    visited_count = bitset_size(bitset_agg(position))
    deviations = {
        "skipped_states": max_position - visited_count,
        "repeated_events": F.count(position) - visited_count,
        "backward_steps": count_if(is_backward),
    }
    return (
        star.per_service(
            with_lag(events, slices, EVENT_TIME, "place"),
            max_position.alias("furthest_position"),
            *(count.alias(name) for name, count in deviations.items()),
        )
        .dropna(subset="furthest_position")
        .withColumnRenamed(SERVICE_ID, "servicio_id")
        .withColumn("conforms", greatest(*deviations) == 0)
    )


def state_funnel(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Count the services that reach and stop at each main flow state, by request month."""
    star = open_star(spark, source)
    position = flow_position(col(STATE_NAME))
    services = requests(
        star, bitset_agg(position).alias("visited"), F.max(position).alias("furthest")
    )
    month = month_start(col("requested_at")).alias("request_month")
    stages = (
        services.groupBy(month, "visited", "furthest")
        .count()
        .select("*", posexplode(lit(list(MAIN_FLOW))).alias("index", "state_name"))
        .withColumn("position", col("index") + 1)
    )
    stage, count = col("position"), col("count")
    reached = F.sum(when(bitset_contains(col("visited"), stage), count).otherwise(0))
    stopped = F.sum(when(col("furthest") == stage, count).otherwise(0))
    return stages.groupBy("request_month", "position", "state_name").agg(
        reached.alias("reached"),
        stopped.alias("stopped"),
        (reached / F.sum("count")).alias("reach_rate"),
    )


def daily_backlog(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Count the services opened, closed and still open on each day of the calendar."""
    star = open_star(spark, source, calendar)
    first_day = lit(star.calendar.first)
    last_day = lit(star.calendar.last)
    timestamps = requests_with_outcome(star, [FINISHED, CANCELLED]).unpivot(
        [], ["requested_at", "outcome_at"], "kind", "moment"
    )
    backlog_events = timestamps.select("kind", col("moment").cast("date").alias("day"))
    days = star.date.select(col("Fecha_Completa").alias("day"))
    # Bucket all earlier events into the day before the calendar starts. The running sum runs in a
    # single task, and this limits its input to one row per calendar day plus one.
    daily_counts = (
        backlog_events.filter(col("day") <= last_day)
        .unionByName(days, allowMissingColumns=True)
        .groupBy(greatest("day", date_sub(first_day, 1)).alias("day"))
        .agg(
            count_if(col("kind") == "requested_at").alias("opened"),
            count_if(col("kind") == "outcome_at").alias("closed"),
        )
    )
    backlog = F.sum(col("opened") - col("closed")).over(Window.orderBy("day"))
    return daily_counts.withColumn("open_at_end", backlog).filter(
        col("day") >= first_day
    )


def state_completion_outlook(spark: SparkSession, source: StarLocation) -> DataFrame:
    """Estimate the completion probability and remaining transitions per client and state.

    Fits a Markov chain per client to the transitions observed up to each service's first
    completion.
    """
    star = open_star(spark, source)
    events = star.events_in().withColumn(
        "is_goal", col(STATE_NAME).eqNullSafe(FINISHED)
    )
    slices = GroupSlices(events, [SERVICE_ID], [EVENT_TIME, STATE_KEY, FACT_KEY])
    has_timestamp = col(EVENT_TIME).isNotNull()
    transitions = with_window_aggregates(
        with_lag(events, slices, EVENT_TIME, STATE_KEY),
        slices,
        {
            "closings": exclusive_running_sum(
                (col("is_goal") & has_timestamp).cast("bigint")
            )
        },
        contributing=events.filter("is_goal"),
    )
    prev_state = when(previous(EVENT_TIME).isNotNull(), previous(STATE_KEY))
    transition_counts = (
        star.per_event(
            transitions.filter(has_timestamp & (col("closings") == 0)),
            slices,
            ["Cliente_Key"],
        )
        .groupBy("Cliente_Key", STATE_KEY, prev_state.alias("previous"), "is_goal")
        .agg(F.count("*").alias("visits"))
    )
    absorption = compute_absorption(
        transition_counts.join(star.client, "Cliente_Key").withColumnsRenamed(
            {"Cliente_ID_Operacional": "group", STATE_KEY: "state"}
        )
    )
    return absorption.join(star.state, col("state") == col(STATE_KEY)).select(
        col("group").alias("cliente_id"),
        col("Orden_Estado").alias("estado_id"),
        "observations",
        col("goal_probability").alias("finish_probability"),
        "expected_moves",
    )


def event_log_transition_times(
    spark: SparkSession,
    source: str | os.PathLike,
    *,
    table: str = "events",
    case: str = "user_id",
    state: str = "event_type",
    time: str = "ts",
    tie: str = "event_id",
    max_hours: float = MAX_PHASE_HOURS,
) -> DataFrame:
    """Compute transition times for any Parquet event log, given its case, state and time columns."""
    event_log = spark.read.parquet(f"{os.fspath(source)}/{table}.parquet")
    return transition_times(event_log, case, state, time, [tie], max_hours)
