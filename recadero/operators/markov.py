"""Absorbing Markov chains, one small chain per group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, struct

# Maximum number of matrix cells that a task solves in one batch.
_MAX_CELLS_PER_BATCH = 1 << 22


def compute_absorption(transitions_df: DataFrame) -> DataFrame:
    """Compute the goal probability and expected moves until absorption for each state.

    ``transitions_df`` counts ``visits`` per integer ``group``, ``state`` and ``previous`` state,
    which is null at the start of a path; ``is_goal`` marks the successful terminal states.
    The result has ``group``, ``state``, ``observations``, ``goal_probability`` and
    ``expected_moves``, in the limit over paths of any length. Every observed path terminates, so
    each group's linear system has a unique solution.

    A group has at most one row per pair of states, regardless of the number of paths. Groups are
    solved in vectorized batches, which is much cheaper than one Python call per group.
    """
    max_cells = _MAX_CELLS_PER_BATCH

    # Nested functions are pickled by value, so executors do not need this package installed.
    def solve_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        transition_lists = batch.column("arrivals")
        chain_idx = np.repeat(
            np.arange(len(transition_lists)),
            transition_lists.value_lengths().to_numpy(),
        )
        state, previous_state, has_previous, is_goal, visits = (
            field.to_numpy(zero_copy_only=False)
            for field in transition_lists.flatten().flatten()
        )
        unique_states, to_idx = np.unique(state, return_inverse=True)
        from_idx = np.searchsorted(unique_states, previous_state)

        observations = np.zeros(
            (len(transition_lists), len(unique_states)), dtype=np.int64
        )
        np.add.at(observations, (chain_idx, to_idx), visits)
        coefficients = np.maximum(observations, 1)[:, :, None] * np.eye(
            len(unique_states)
        )
        np.subtract.at(
            coefficients,
            (chain_idx[has_previous], from_idx[has_previous], to_idx[has_previous]),
            visits[has_previous],
        )
        rhs = np.zeros((*observations.shape, 2))
        np.add.at(rhs, (chain_idx[is_goal], to_idx[is_goal], 0), visits[is_goal])
        np.add.at(
            rhs,
            (chain_idx[has_previous], from_idx[has_previous], 1),
            visits[has_previous],
        )

        observed_idx = np.nonzero(observations)
        solution = np.linalg.solve(coefficients, rhs)[observed_idx]
        return pa.record_batch(
            {
                "group": batch.column("group").to_numpy()[observed_idx[0]],
                "state": unique_states[observed_idx[1]],
                "observations": observations[observed_idx],
                "goal_probability": np.abs(solution[:, 0].clip(0, 1)),
                "expected_moves": np.abs(solution[:, 1].clip(0)),
            }
        )

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            num_states = len(batch.column("arrivals").flatten().field("state").unique())
            chunk_size = max(1, max_cells // num_states**2)
            yield from (
                solve_batch(batch.slice(offset, chunk_size))
                for offset in range(0, len(batch), chunk_size)
            )

    transition = struct(
        "state",
        coalesce("previous", "state").alias("previous"),
        col("previous").isNotNull().alias("moved"),
        "is_goal",
        "visits",
    )
    chains_df = transitions_df.groupBy("group").agg(
        collect_list(transition).alias("arrivals")
    )
    return chains_df.mapInArrow(
        solve_partition,
        "group bigint, state bigint, observations bigint, "
        "goal_probability double, expected_moves double",
    )
