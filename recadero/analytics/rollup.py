"""Activity rollups at every level of the calendar and destination hierarchies, for drill-down."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, row_number, when

from recadero.domain import Calendar
from recadero.sources.operational import SourceLocation, open_sources
from recadero.warehouse.model import SERVICE_ID, LoadSettings
from recadero.warehouse.star import LiveStarSchema

# The levels of the two drill-down hierarchies, coarsest first, mapped to their grouping columns.
TIME_LEVELS = {
    "all": (),
    "year": ("Ano",),
    "quarter": ("Ano", "Trimestre"),
    "month": ("Ano", "Trimestre", "Numero_Mes"),
}
PLACE_LEVELS = {
    "country": (),
    "province": ("departamento_id",),
    "city": ("departamento_id", "ciudad_id"),
}


def demand_rollup(
    spark: SparkSession, source: SourceLocation, *, calendar: Calendar = Calendar()
) -> DataFrame:
    """Count events and distinct services for every combination of time level and place level.

    Each service has one destination and is flagged once per period, in its first active month.
    This turns distinct counts into sums, so the twelve grouping sets expand a pre-aggregated
    month-by-city table instead of replicating every event twelve times.
    """
    sources = open_sources(spark, source)
    star = LiveStarSchema(sources, LoadSettings(calendar))
    month_cols = TIME_LEVELS["month"]
    city_cols = PLACE_LEVELS["city"]
    service_months = star.per_service(
        star.dated(star.events),
        count("*").alias("events"),
        by=month_cols,
        keys=["Geografia_Destino_Key"],
    )
    flags = {
        level: _first_month_in_period_flag(columns)
        for level, columns in TIME_LEVELS.items()
    }
    sums = [F.sum(name).alias(name) for name in ("events", *flags)]
    cities = star.geography.select(
        col("Geografia_Key").alias("Geografia_Destino_Key")
    ).join(sources.cities, col("Geografia_Destino_Key") == col("ciudad_id"))
    grouping_sets = [
        [*a, *b] for a, b in product(TIME_LEVELS.values(), PLACE_LEVELS.values())
    ]
    rollup = (
        service_months.withColumns(flags)
        .groupBy(*month_cols, "Geografia_Destino_Key")
        .agg(*sums)
        .join(cities, "Geografia_Destino_Key")
        .groupingSets(grouping_sets, *month_cols, *city_cols)
        .agg(*sums)
    )
    return rollup.select(
        _finest_level_value(TIME_LEVELS, lit).alias("time_level"),
        _finest_level_value(PLACE_LEVELS, lit).alias("place_level"),
        *month_cols,
        *city_cols,
        "events",
        _finest_level_value(TIME_LEVELS, col).alias("services"),
    )


def _first_month_in_period_flag(columns: Sequence[str]) -> Column:
    """Return 1 for a service's first month in each period defined by ``columns``, else 0."""
    window = Window.partitionBy(SERVICE_ID).orderBy(*TIME_LEVELS["month"])
    is_first = row_number().over(window) == 1
    for column in columns:
        is_first = is_first | (col(column) != lag(column).over(window))
    return is_first.cast("int")


def _finest_level_value(
    levels: Mapping[str, Sequence[str]], value_fn: Callable[[str], Column]
) -> Column:
    """Return ``value_fn(level)`` for the finest level whose grouping columns are non-null."""
    coarsest, *finer = levels
    cases = (
        when(col(levels[level][-1]).isNotNull(), value_fn(level))
        for level in finer[::-1]
    )
    return coalesce(*cases, value_fn(coarsest))
