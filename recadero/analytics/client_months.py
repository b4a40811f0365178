"""Service counts by client name and month: long format, pivoted matrix and matrix density.

A month is active if any service has an event in it. Clients with the same name are grouped together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegerType

from recadero.domain import MONTH_NAMES
from recadero.domain import Calendar
from recadero.functions.literals import array_literal
from recadero.functions.temporal import month_label, month_name
from recadero.session import materialize
from recadero.warehouse.star import StarSchema, StarLocation, open_star

CLIENT_NAME_COL = "Nombre_Cliente"


def client_month_grid(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Count services for every client name and active month, including zero counts."""
    matrix, active_months = _pivot_monthly_counts(open_star(spark, source, calendar))
    counts = array(*map(str, active_months)).cast("array<bigint>")
    # Sort before exploding, so the sort handles one row per client name instead of one per cell.
    cells = (
        matrix.select(CLIENT_NAME_COL, counts.alias("counts"))
        .orderBy(asc_nulls_first(CLIENT_NAME_COL))
        .select(
            "*",
            posexplode(array_literal(active_months, IntegerType())).alias(
                "place", "month"
            ),
        )
    )
    year = (col("month") / 100).cast("int")
    month = col("month") % 100
    return cells.select(
        CLIENT_NAME_COL,
        year.alias("Ano"),
        month_name(month).alias("Nombre_Mes"),
        month.alias("Numero_Mes"),
        get("counts", "place").alias("Total_Servicios"),
        month_label(year, month).alias("Mes_Ano"),
    )


def client_month_pivot(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Pivot service counts to one row per client name and one column per calendar month.

    The schema does not depend on the data: an inactive month gets an all-null column.
    """
    star = open_star(spark, source, calendar)
    matrix, active_months = _pivot_monthly_counts(star)
    all_months = [100 * year + month for year, month in star.calendar.months]
    null_columns = {
        str(month): lit(None).cast("bigint")
        for month in all_months
        if month not in active_months
    }
    return _label_month_columns(
        matrix.withColumns(null_columns), all_months, separator="_"
    )


def client_month_matrix(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Pivot service counts by client name and active month, with columns like ``Enero 2024``."""
    return _label_month_columns(
        *_pivot_monthly_counts(open_star(spark, source, calendar)), separator=" "
    )


def client_month_density(
    spark: SparkSession, source: StarLocation, *, calendar: Calendar | None = None
) -> DataFrame:
    """Return the size of the client-by-month matrix and its percentage of non-zero cells."""
    counts, active_months = _monthly_service_counts(open_star(spark, source, calendar))
    client_count = count("*")
    nonzero_cells = zeroifnull(F.sum("months"))
    total_cells = client_count * len(active_months)
    return (
        counts.dropna(subset=CLIENT_NAME_COL)
        .groupBy(CLIENT_NAME_COL)
        .agg(count_distinct("month").alias("months"))
        .agg(
            client_count.alias("clientes_totales"),
            when(client_count > 0, len(active_months))
            .otherwise(0)
            .cast("bigint")
            .alias("meses_totales"),
            total_cells.alias("celdas_totales"),
            nonzero_cells.alias("celdas_con_datos"),
            try_divide(100.0 * nonzero_cells, total_cells).alias("densidad_datos"),
        )
    )


def _monthly_service_counts(star: StarSchema) -> tuple[DataFrame, list[int]]:
    """Return the service ``count`` per client and ``month`` (YYYYMM), and the active months.

    A client without services gets one row with a null month and count. The result is empty if
    there are no active months.
    """
    month = (100 * col("Ano") + col("Numero_Mes")).alias("month")
    services = star.per_service(
        star.dated(star.events), by=[month], keys=["Cliente_Key"]
    )
    counts = materialize(services.groupBy("Cliente_Key", "month").count())
    # Safe to collect: the number of months is bounded by the calendar.
    active_months = sorted(
        row.month for row in counts.select("month").distinct().collect()
    )
    clients = star.client.filter(lit(bool(active_months)))
    return clients.join(counts, "Cliente_Key", "left"), active_months


def _pivot_monthly_counts(star: StarSchema) -> tuple[DataFrame, list[int]]:
    """Return counts per client name with one column per active month, and the active months."""
    counts, active_months = _monthly_service_counts(star)
    agg_exprs = [
        f"sum(if(month = {month}, count, 0)) AS `{month}`" for month in active_months
    ]
    matrix = (
        counts.groupBy(CLIENT_NAME_COL).agg(*map(expr, agg_exprs))
        if active_months
        else counts.select(CLIENT_NAME_COL)
    )
    return matrix, active_months


def _label_month_columns(
    matrix: DataFrame, months: list[int], separator: str
) -> DataFrame:
    labels = (
        f"{MONTH_NAMES[month % 100 - 1]}{separator}{month // 100}" for month in months
    )
    return (
        matrix.dropna(subset=CLIENT_NAME_COL)
        .select(CLIENT_NAME_COL, *map(str, months))
        .toDF(CLIENT_NAME_COL, *labels)
    )
