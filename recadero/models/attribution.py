"""Attribute pickup delays to couriers and clients with a crossed-effects model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log1p, struct

from recadero.analytics.lifecycle import phase_durations
from recadero.domain import ASSIGNED, PICKED_UP
from recadero.functions.temporal import micros_to_hours
from recadero.operators.effects import fit_crossed_effects
from recadero.operators.reshape import union_all
from recadero.operators.sizing import broadcast_if_small
from recadero.session import materialize
from recadero.sources.operational import SourceLocation, open_sources
from recadero.warehouse.star import LiveStarSchema

_ENTITY_KEYS = {"courier": "Mensajero_Key", "client": "Cliente_Key"}


def pickup_delay_attribution(
    spark: SparkSession, source: SourceLocation, *, penalty: float = 5.0
) -> DataFrame:
    """Estimate each courier's and client's multiplicative effect on the pickup wait time.

    Simple averages would penalize a courier for serving slow clients, so all effects are fitted
    jointly on log wait minutes, centered on the service level's mean. The ``penalty`` acts like
    that many average pickups, shrinking the factor towards 1 for entities with little history.
    """
    pair_stats = _excess_waits(LiveStarSchema(open_sources(spark, source)))
    return union_all(
        effects.select(
            lit(entity_type).alias("party"),
            col(key).alias("party_id"),
            col("count").alias("pickups"),
            exp("effect").alias("delay_factor"),
        )
        for (entity_type, key), effects in zip(
            _ENTITY_KEYS.items(),
            fit_crossed_effects(pair_stats, *_ENTITY_KEYS.values(), penalty),
        )
    )


def _excess_waits(star: LiveStarSchema) -> DataFrame:
    """Return the pickup ``count`` and ``total`` excess log wait per known courier-client pair."""
    entity_keys = list(_ENTITY_KEYS.values())
    waits = phase_durations(star, keys=[*entity_keys, "tipo_servicio_id"]).filter(
        (col("from_state") == ASSIGNED) & (col("to_state") == PICKED_UP)
    )
    for dimension_keys in (
        star.courier.select("Mensajero_Key"),
        star.client.select("Cliente_Key"),
    ):
        waits = star.lookup(waits, dimension_keys)
    # Wrap the service level in a struct to make the join key null-safe.
    stats_by_level = materialize(
        waits.groupBy(*entity_keys, struct("tipo_servicio_id").alias("level")).agg(
            count("*").alias("count"),
            F.sum(log1p(60 * micros_to_hours(col("micros")))).alias("sum"),
        )
    )
    mean_log_wait = F.sum("sum") / F.sum("count")
    level_means = materialize(
        stats_by_level.groupBy("level").agg(mean_log_wait.alias("mean"))
    )
    excess = col("sum") - col("count") * col("mean")
    return (
        stats_by_level.join(broadcast_if_small(level_means), "level")
        .groupBy(*entity_keys)
        .agg(F.sum("count").alias("count"), F.sum(excess).alias("total"))
    )
