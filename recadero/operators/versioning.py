"""Build type 2 slowly changing dimensions (SCD2) from a change log or full snapshots.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Null is unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from recadero.functions.temporal import instant
from recadero.operators.asof import as_of_join
from recadero.operators.keys import with_dense_key
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import (
    first_after,
    last_before,
    exclusive_running_sum,
    with_window_aggregates,
)
from recadero.session import materialize


def as_initial_versions(df: DataFrame) -> DataFrame:
    """Add SCD2 columns that mark every row as current, with an unbounded validity period."""
    unbounded = lit(None).cast("timestamp_ntz")
    return df.withColumns(
        {"valid_from": unbounded, "valid_to": unbounded, "is_current": lit(True)}
    )


def build_versions_from_log(
    log_df: DataFrame,
    key_col: str,
    time_col: str,
    deleted_col: str,
    tracked_cols: Sequence[str],
    sample_source_df: DataFrame | None = None,
) -> DataFrame:
    """Replay a change log with at most one row per key and timestamp into numbered versions.

    A row where ``deleted_col`` is true closes the current version. Any other row closes it and
    opens a new one with that row's values, unless all ``tracked_cols`` are unchanged. A null
    timestamp represents the state before the log began. If given, ``sample_source_df`` is sampled
    instead of the log and must have the key and time columns.
    """
    slices = GroupSlices(
        log_df if sample_source_df is None else sample_source_df, [key_col], [time_col]
    )
    state = col("_state")
    states_df = log_df.withColumn(
        "_state", when(~col(deleted_col), struct(*tracked_cols))
    )
    lagged_df = with_window_aggregates(
        states_df, slices, {"_before": last_before(struct(state))}
    )
    changes_df = lagged_df.filter(~state.eqNullSafe(col("_before._state")))

    opens_version = state.isNotNull()
    aggregates = {
        "_earlier": exclusive_running_sum(opens_version.cast("bigint")),
        "valid_to": first_after(col(time_col)),
    }
    return (
        with_window_aggregates(changes_df, slices, aggregates)
        .filter(opens_version)
        .select(
            key_col,
            (col("_earlier") + 1).cast("int").alias("version"),
            *(
                column
                for column in log_df.columns
                if column not in (key_col, time_col, deleted_col)
            ),
            col(time_col).alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def join_version_as_of(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    value_cols: Sequence[str],
    *,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_cols`` from the version valid for each row's key and timestamp, or nulls if none.

    ``versions_df`` is scanned more than once, so materialize it if it is expensive to compute.
    ``sample`` is passed through to ``as_of_join``.
    """
    is_unexpired = col("valid_to").isNull() | (col(time_col) < col("valid_to"))
    lookup_cols = [*value_cols, "valid_to"]
    joined_df = as_of_join(
        df, versions_df, key_col, time_col, "valid_from", lookup_cols, sample=sample
    )
    return joined_df.select(
        *df.columns,
        *(when(is_unexpired, col(column)).alias(column) for column in value_cols),
    )


def compute_scd2_changes(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    surrogate_key: str,
    natural_key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
    max_surrogate_key: int,
) -> DataFrame:
    """Return the rows to upsert on ``surrogate_key`` so that the history matches the snapshot.

    Current versions that are missing or changed in the snapshot are closed at ``as_of``. New and
    changed snapshot rows get a new version, with surrogate keys assigned after
    ``max_surrogate_key`` in ``natural_key`` order.
    """
    tracked_values = struct(*tracked_cols)
    current_df = history_df.filter("is_current").select(
        natural_key, surrogate_key, "valid_from", tracked_values.alias("old")
    )
    joined_df = current_df.join(
        snapshot_df.select(natural_key, tracked_values.alias("new")),
        natural_key,
        "full",
    )
    changes_df = materialize(joined_df.filter(~col("old").eqNullSafe(col("new"))))

    expired_df = changes_df.filter(col("old").isNotNull()).select(
        surrogate_key,
        natural_key,
        "old.*",
        "valid_from",
        instant(as_of).alias("valid_to"),
        lit(False).alias("is_current"),
    )
    incoming_df = changes_df.filter(col("new").isNotNull()).select(natural_key, "new.*")
    new_versions_df = as_initial_versions(incoming_df).withColumn(
        "valid_from", instant(as_of)
    )
    return expired_df.unionByName(
        with_dense_key(
            new_versions_df, surrogate_key, natural_key, after=max_surrogate_key
        )
    )
