"""As-of join: match each row to the nearest earlier or later row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from recadero.operators.sizing import is_auto_broadcastable, sample_for_slicing_or_empty
from recadero.operators.slices import GroupSlices
from recadero.operators.windows import first_after, last_before, with_window_aggregates


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    value_columns: Sequence[str],
    *,
    ties: Sequence[str] = (),
    forward: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_columns`` from the latest right row with the same ``key`` at or before each left
    row's ``left_time``. They are null if there is no match or the left key or time is null.

    With ``forward``, match the earliest row at or after that time. Right rows with equal timestamps
    are ordered by ``ties``, and a null ``right_time`` sorts first. The inputs are unioned and
    sorted, so the cost is the sum of their sizes rather than the product a range join incurs on a
    hot key. Both are scanned more than once, so materialize any expensive input. Alternatively,
    pass a cheaper ``sample_for_slicing`` of ``left_df`` as ``sample`` to scan ``left_df`` only once.
    """
    if sample is None:
        sample = sample_for_slicing_or_empty(left_df)
        if is_auto_broadcastable(left_keys := left_df.select(key)):
            right_df = right_df.join(left_keys, key, "left_semi")
    tie_columns = {f"_tie_{column}": column for column in ties}
    candidates = right_df.filter(col(key).isNotNull()).select(
        key,
        col(right_time).alias(left_time),
        lit(1 if forward else -1).alias("_side"),
        *(col(column).alias(name) for name, column in tie_columns.items()),
        struct(*value_columns).alias("_values"),
    )

    def union_sides(probes: DataFrame, candidates: DataFrame) -> DataFrame:
        probes = probes.withColumns(
            {"_side": lit(0), "_spread": F.hash(*left_df.columns)}
        )
        return probes.unionByName(candidates, allowMissingColumns=True)

    union_df = union_sides(left_df, candidates)
    union_sample = union_sides(sample, sample_for_slicing_or_empty(candidates))
    slices = GroupSlices(
        union_sample,
        [key],
        [left_time, "_side", *tie_columns, "_spread"],
        is_sample=True,
    )
    nearest = (first_after if forward else last_before)(col("_values"))
    is_probe = col("_side") == 0
    matched_df = with_window_aggregates(
        union_df, slices, {"_nearest": nearest}, union_df.filter(~is_probe)
    )
    matched_values = when(col(left_time).isNotNull(), col("_nearest"))
    return matched_df.filter(is_probe).select(
        *left_df.columns,
        *(matched_values[column].alias(column) for column in value_columns),
    )
