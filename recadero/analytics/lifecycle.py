"""Service lifecycle metrics: request time, delivery duration and phase durations.

These definitions are shared by the analytics modules. Durations are integer microseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    struct,
    when,
)

from recadero.domain import FINISHED, MAX_DELIVERY_HOURS, MAX_PHASE_HOURS, REQUESTED
from recadero.functions.temporal import micros_between, within_hours
from recadero.operators.sizing import broadcast_if_small
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import previous, with_lag
from recadero.warehouse.model import (
    EVENT_TIME,
    FACT_KEY,
    SERVICE_ID,
    STATE_KEY,
    STATE_NAME,
)
from recadero.warehouse.star import StarSchema

PHASE_SEPARATOR = " -> "


def first_event_time(state: str) -> Column:
    """Return an aggregate expression for the earliest event time in ``state``."""
    return F.min(when(col(STATE_NAME) == state, col(EVENT_TIME)))


def last_event_time(state: str) -> Column:
    """Return an aggregate expression for the latest event time in ``state``."""
    return F.max(when(col(STATE_NAME) == state, col(EVENT_TIME)))


def delivery_duration_micros(max_hours: float = MAX_DELIVERY_HOURS) -> Column:
    """Return an aggregate expression for the time from the first event to the last finished event.

    Apply it to a service's events in all known states. The result is null if the service is
    unfinished or took ``max_hours`` or more.
    """
    duration = micros_between(F.min(EVENT_TIME), last_event_time(FINISHED))
    return when(within_hours(duration, max_hours), duration)


def requests(
    star: StarSchema, *aggregates: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the services with a non-null ``requested_at``, plus any additional ``aggregates``
    computed over their events in known states."""
    events = star.events_in() if aggregates else star.events_in(REQUESTED)
    requested_at = first_event_time(REQUESTED).alias("requested_at")
    services = star.per_service(events, requested_at, *aggregates, keys=keys)
    return services.filter(col("requested_at").isNotNull())


def requests_with_outcome(
    star: StarSchema, outcome_states: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``requests`` with ``outcome_at``, the first outcome time at or after the request."""
    events = star.events_in(REQUESTED, *outcome_states)
    events = events.withColumn("is_outcome", col(STATE_NAME) != REQUESTED)
    slices = GroupSlices(events, [SERVICE_ID], [EVENT_TIME, "is_outcome", FACT_KEY])
    event_time = col(EVENT_TIME)
    is_outcome = col("is_outcome")
    # In event time order, the target outcome is the first one that immediately follows a request.
    follows_request = ~previous("is_outcome") & previous(EVENT_TIME).isNotNull()
    services = star.per_service(
        with_lag(events, slices, EVENT_TIME, "is_outcome"),
        F.min(when(~is_outcome, event_time)).alias("requested_at"),
        F.min(when(is_outcome & follows_request, event_time)).alias("outcome_at"),
        keys=keys,
    )
    return services.filter(col("requested_at").isNotNull())


def pivot_state_events(
    star: StarSchema, keys: Sequence[str] = (), **time_exprs: str
) -> tuple[DataFrame, list[str]]:
    """Pivot events to one row per service and one struct column per known state.

    Returns the DataFrame and the state column names in process order. Each struct holds the
    ``time_exprs`` (SQL aggregates over the service's events in that state), followed by the state's
    index (``place``) and ``name``. The struct is null if the first aggregate is null.

    The states are a small, manually maintained list. Pivoting on them lets partial aggregation
    reduce each service to one row before the only shuffle.
    """
    states = sorted(star.state.select(STATE_KEY, STATE_NAME).collect()) or [
        ("NULL", None)
    ]
    aggregates, state_cols = [], {}
    for index, (key, name) in enumerate(states):
        state_filter = f"FILTER (WHERE {STATE_KEY} = {key})"
        aggregates += [
            f"{expr} {state_filter} AS {field}_{index}"
            for field, expr in time_exprs.items()
        ]
        fields = [
            *(f"{field}_{index} AS {field}" for field in time_exprs),
            f"{index} AS place",
        ]
        state_struct = struct(
            *map(F.expr, fields), lit(name).cast("string").alias("name")
        )
        state_cols[f"visit_{index}"] = when(
            state_struct[next(iter(time_exprs))].isNotNull(), state_struct
        )
    services = star.per_service(star.events, *map(F.expr, aggregates), keys=keys)
    return services.withColumns(state_cols), list(state_cols)


def phase_durations(
    star: StarSchema, keys: Sequence[str] = (), max_hours: float = MAX_PHASE_HOURS
) -> DataFrame:
    """Return one row per service and phase: ``from_state``, ``to_state``, ``micros`` and ``Fase``.

    A service's events are considered in process order, then by timestamp with nulls first. A phase
    runs from the last event of one state to the first event of the next state the service reached.
    It is kept if both events have a timestamp and a state name, the names differ and the duration
    is below ``max_hours``.

    Only the first and last event in each state are needed, so min/max aggregates avoid sorting
    each service's events.
    """
    # Replace null timestamps with a far-past sentinel so the phase into that state is filtered out.
    entered_at_expr = f"min(coalesce({EVENT_TIME}, TIMESTAMP_NTZ '-99999-01-01'))"
    services, state_cols = pivot_state_events(
        star, keys, entered_at=entered_at_expr, left_at=f"max({EVENT_TIME})"
    )

    def build_phase(index: int) -> Column:
        # The first state is paired with itself, then dropped by the from_state != to_state filter.
        current_state = col(state_cols[index])
        previous_state = coalesce(*reversed(state_cols[: max(index, 1)]))
        return struct(
            previous_state["name"].alias("from_state"),
            current_state["name"].alias("to_state"),
            micros_between(
                previous_state["left_at"], current_state["entered_at"]
            ).alias("micros"),
        )

    phases = inline(array(*map(build_phase, range(len(state_cols)))))
    return (
        services.select(SERVICE_ID, *keys, phases)
        .filter(col("from_state") != col("to_state"))
        .filter(within_hours(col("micros"), max_hours))
        .withColumn("Fase", concat("from_state", lit(PHASE_SEPARATOR), "to_state"))
    )


def with_origin_city(
    star: StarSchema, services: DataFrame, how: str = "inner"
) -> DataFrame:
    """Replace ``Sede_Origen_Key`` with the site's ``ciudad_id``. A left join keeps unmatched rows."""
    sites = star.site.select(col("Sede_Key").alias("Sede_Origen_Key"), "Geografia_Key")
    cities = star.geography.select("Geografia_Key", "Ciudad_ID_Operacional")
    return (
        star.lookup(services, sites, how)
        .join(
            broadcast_if_small(cities.toDF("Geografia_Key", "ciudad_id")),
            "Geografia_Key",
            how,
        )
        .drop("Sede_Origen_Key", "Geografia_Key")
    )
