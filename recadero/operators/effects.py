"""Ridge regression for the additive effects of two crossed factors, such as courier and client."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from recadero.operators.joins import salted_join
from recadero.operators.sizing import TableProfile
from recadero.session import materialize


def fit_crossed_effects(
    cells: DataFrame, left: str, right: str, penalty: float, tolerance: float = 1e-10
) -> tuple[DataFrame, DataFrame]:
    """Return ``count`` and ``effect`` per id for each of the integer columns ``left`` and ``right``.

    ``cells`` has one row per pair of ids, with the ``count`` and ``total`` of its observations. The
    effects minimise the squared differences between each observation and the sum of its two
    effects, plus ``penalty`` times the squared effects.

    The optimal ``left`` effects have a closed form given the ``right`` effects, so only the latter
    are solved for, using preconditioned conjugate gradients. Each iteration costs two joins with
    ``cells``. Iteration stops when the relative residual falls to ``tolerance``.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    cells = materialize(cells.select(left, right, "count", "total"))
    profile = TableProfile(cells.select(left, right))
    diagonal = col("count") + penalty
    residual = col("residual")
    matvec = col("image")

    def aggregate_neighbours(
        values_df: DataFrame, column: str, group_key: str
    ) -> DataFrame:
        """Per ``group_key``, sum count, total and the count-weighted ``column`` of paired ids."""
        join_key = right if group_key == left else left
        neighbour_values = values_df.select(join_key, col(column).alias("value"))
        return (
            salted_join(
                cells, neighbour_values, join_key, spread_by=group_key, like=profile
            )
            .groupBy(group_key)
            .agg(
                F.sum("count").alias("count"),
                F.sum("total").alias("total"),
                F.sum(col("count") * col("value")).alias("received"),
            )
        )

    def solve_left_effects(right_effects: DataFrame) -> DataFrame:
        effect = (col("total") - col("received")) / diagonal
        return aggregate_neighbours(right_effects, "effect", left).select(
            left, "count", effect.alias("effect")
        )

    def with_matvec(state: DataFrame) -> DataFrame:
        """Add ``image``, the ``right`` effects' system matrix multiplied by ``direction``."""
        left_sums = aggregate_neighbours(state, "direction", left).withColumn(
            "echo", col("received") / diagonal
        )
        right_sums = aggregate_neighbours(left_sums, "echo", right).select(
            right, "received"
        )
        product = diagonal * col("direction") - col("received")
        return (
            state.join(right_sums, right).withColumn("image", product).drop("received")
        )

    zero_effects = cells.select(right, lit(0.0).alias("effect")).distinct()
    state = (
        aggregate_neighbours(solve_left_effects(zero_effects), "effect", right)
        .select(right, "count", (col("total") - col("received")).alias("residual"))
        .withColumns({"effect": lit(0.0), "direction": residual / diagonal})
    )
    state, initial_norm_sq = materialize(state), None
    while True:
        state = materialize(with_matvec(state))
        terms = (residual * residual, residual * matvec, matvec * matvec)
        residual_norm_sq, cross_term, matvec_norm_sq, curvature = state.agg(
            *(F.sum(term / diagonal) for term in terms),
            F.sum(col("direction") * matvec),
        ).first()
        initial_norm_sq = initial_norm_sq or residual_norm_sq
        if not residual_norm_sq or residual_norm_sq <= tolerance**2 * initial_norm_sq:
            break
        alpha = residual_norm_sq / curvature
        beta = (
            max(
                residual_norm_sq - 2 * alpha * cross_term + alpha**2 * matvec_norm_sq, 0
            )
            / residual_norm_sq
        )
        state = (
            state.withColumn("effect", col("effect") + alpha * col("direction"))
            .withColumn("residual", residual - alpha * matvec)
            .withColumn("direction", residual / diagonal + beta * col("direction"))
        )
    return solve_left_effects(state), state.select(right, "count", "effect")
