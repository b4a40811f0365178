"""State transition counts and durations for generic event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count

from recadero.functions.temporal import micros_to_hours, micros_between, within_hours
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import previous, with_lag


def transition_times(
    event_log: DataFrame,
    case: str,
    state: str,
    time: str,
    ties: Sequence[str],
    max_hours: float,
) -> DataFrame:
    """Return the transition count and mean duration in hours for each pair of states.

    Events within a case are ordered by ``time``, ``ties`` and then state. Events with a null case,
    state or time are ignored, as are self-transitions and durations of ``max_hours`` or more.
    """
    events = event_log.select(case, time, *ties, state).dropna(
        subset=[case, state, time]
    )
    slices = GroupSlices(events, [case], [time, *ties, state])
    if slices.has_crowded_tie:
        # Exact duplicates add no transitions and cannot be split across slices, so deduplicate first.
        events = events.distinct()
    duration_micros = micros_between(previous(time), col(time))
    return (
        with_lag(events, slices, state, time)
        .filter(
            (previous(state) != col(state)) & within_hours(duration_micros, max_hours)
        )
        .groupBy(previous(state).alias("from_state"), col(state).alias("to_state"))
        .agg(
            count("*").alias("transitions"),
            micros_to_hours(avg(duration_micros)).alias("mean_hours"),
        )
    )
