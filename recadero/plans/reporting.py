"""Run the standard business report and ad hoc SQL against the published warehouse."""

from __future__ import annotations

import os
import re

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from recadero.analytics.client_months import client_month_grid
from recadero.analytics.clients import top_sites
from recadero.analytics.couriers import top_couriers
from recadero.analytics.delays import avg_delivery_hours, phase_delays
from recadero.analytics.demand import (
    requests_by_hour,
    requests_by_weekday,
    services_by_month,
)
from recadero.analytics.incidents import incident_frequency
from recadero.operators.reshape import union_all
from recadero.operators.sizing import ids_fit_broadcast_hint, fits_broadcast_hint
from recadero.plans.refresh import published_or_built
from recadero.sources.operational import SourceLocation
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target, replace_tables_concurrently
from recadero.warehouse import model
from recadero.warehouse.star import StoredStarSchema

# The analyses for the nine business questions, in order, each mapped to its measure column.
REPORT_MEASURES = {
    services_by_month: "Total_Servicios",
    requests_by_weekday: "Total_Servicios",
    requests_by_hour: "Total_Servicios",
    client_month_grid: "Total_Servicios",
    top_couriers: "Total_Servicios_Prestados",
    top_sites: "Total_Servicios",
    avg_delivery_hours: "Tiempo_Promedio_Total_Horas",
    phase_delays: "Tiempo_Promedio_Horas",
    incident_frequency: "Total_Ocurrencias",
}

# Courier keys and service ids are packed into bitmaps as in ``idsets``: 64 consecutive ids each.
_COURIERS_BY_VEHICLE_SQL = """
SELECT Tipo_Vehiculo, Mensajero_Key >> 6 AS word, bit_or(1L << (Mensajero_Key & 63)) AS couriers
FROM Dim_Mensajero
GROUP BY ALL
"""
_ACTIVITY_BY_URGENCY_AND_VEHICLE_SQL = """
WITH vehicles AS ({vehicles}),
per_word AS (
    SELECT {hint} Ano, Trimestre, Categoria_Urgencia, Tipo_Vehiculo, Servicio_ID_Operacional >> 6,
           sum(Contador_Estados) AS states,
           bit_count(bit_or(1L << (Servicio_ID_Operacional & 63))) AS services
    FROM Fact_Cambio_Estado_Servicio
    JOIN Dim_Fecha USING (Fecha_Key)
    JOIN Dim_Urgencia_Servicio USING (Urgencia_Servicio_Key)
    JOIN vehicles ON word = (Mensajero_Key >> 6) AND bit_get(couriers, Mensajero_Key & 63) = 1
    GROUP BY ALL
)
SELECT Ano, Trimestre, Categoria_Urgencia, Tipo_Vehiculo,
       sum(states) AS Total_Estados, zeroifnull(sum(services)) AS Total_Servicios
FROM per_word
GROUP BY ALL
"""

# Matches the two forms of code execution in an analyzed plan: script transforms and Java reflection.
_CODE_EXECUTION_PATTERN = re.compile(
    r"\bScriptTransformation\b|\b(?:try_reflect|reflect|java_method)\("
)


class RefusedStatementError(ValueError):
    """Raised when a SQL statement is not a read-only query."""


def business_report(
    spark: SparkSession, source: SourceLocation, target: Target = None
) -> DataFrame:
    """Run the nine business analyses against the warehouse and save each result as a table.

    ``source`` is a published warehouse, or operational tables from which one is built first.
    Returns each result's row count and the sum of its measure.
    """
    return answer_questions(spark, published_or_built(spark, source).root, target)


def answer_questions(
    spark: SparkSession, warehouse: str | os.PathLike, target: Target = None
) -> DataFrame:
    """Run the nine analyses on a single warehouse snapshot and write the results to ``target``."""
    warehouse_store = Store(spark, warehouse)
    star = StoredStarSchema(warehouse_store)
    report_store = open_target(spark, target, "report")
    if report_store.root == warehouse_store.root:
        raise ValueError(
            "the report only reads the warehouse; give it a target of its own"
        )
    analyses_by_name = {analysis.__name__: analysis for analysis in REPORT_MEASURES}
    replace_tables_concurrently(
        report_store, analyses_by_name, lambda name: analyses_by_name[name](spark, star)
    )
    report_store.commit(warehouse_version=warehouse_store.version)
    return union_all(
        report_store.read(analysis.__name__).agg(
            lit(question_number).alias("question"),
            lit(analysis.__name__).alias("analysis"),
            count("*").alias("row_count"),
            F.sum(measure).cast("double").alias("measure_sum"),
        )
        for question_number, (analysis, measure) in enumerate(
            REPORT_MEASURES.items(), start=1
        )
    )


def warehouse_sql(
    spark: SparkSession, source: SourceLocation, *, statement: str | None = None
) -> DataFrame:
    """Run a read-only SQL query that can reference the ten warehouse tables by name.

    ``source`` is a published warehouse, or operational tables from which one is built first.
    The default ``statement`` counts state changes and services by quarter, urgency and vehicle.
    """
    warehouse = published_or_built(spark, source)
    if statement is None:
        statement = build_activity_sql(warehouse)
    return query_warehouse(spark, warehouse.root, statement)


def build_activity_sql(warehouse: Store) -> str:
    """Build SQL counting state changes and exact distinct services by quarter, urgency and vehicle.

    Encoded as bitmaps, millions of couriers fit in a broadcast, so the fact table can be
    pre-aggregated without a shuffle join.
    """
    vehicles_df = query_warehouse(
        warehouse.spark, warehouse.root, _COURIERS_BY_VEHICLE_SQL
    )
    broadcast_tables = [
        t
        for t in (model.DIM_DATE, model.DIM_URGENCY)
        if fits_broadcast_hint(warehouse.read(t))
    ]
    if ids_fit_broadcast_hint(vehicles_df):
        broadcast_tables.append("vehicles")
    hint = (
        f"/*+ BROADCAST({', '.join(broadcast_tables)}) */" if broadcast_tables else ""
    )
    return _ACTIVITY_BY_URGENCY_AND_VEHICLE_SQL.format(
        vehicles=_COURIERS_BY_VEHICLE_SQL, hint=hint
    )


def query_warehouse(
    spark: SparkSession, warehouse: str | os.PathLike, statement: str
) -> DataFrame:
    """Run ``statement`` with the published tables available by name.

    Spark executes commands eagerly, so the statement is wrapped in a subquery, where the parser
    accepts only queries. The table names are CTEs scoped to this statement. This guards against
    mistakes but is not a security boundary; use storage permissions to restrict untrusted users.
    """
    store = Store(spark, warehouse).require(model.TABLES)
    table_dfs = {table: store.read(table) for table in model.TABLES}
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in table_dfs)
    query = statement.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    try:
        result_df = spark.sql(f"WITH {ctes} SELECT * FROM (\n{query}\n)", **table_dfs)
    except ParseException as error:
        reason = str(error).strip().splitlines()[0]
        raise RefusedStatementError(
            f"only a single query may be run: {reason}"
        ) from error
    if _CODE_EXECUTION_PATTERN.search(
        result_df._jdf.queryExecution().analyzed().toString()
    ):
        raise RefusedStatementError("a query may not run scripts or Java methods")
    return result_df
