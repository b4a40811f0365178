"""Referential integrity and constraint checks on the warehouse tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, shiftright

from recadero.domain import UNKNOWN_KEY
from recadero.functions.classify import map_lookup
from recadero.operators.foreign_keys import foreign_key_counts
from recadero.operators.reshape import union_all
from recadero.plans.refresh import prepare, publish, published_or_built
from recadero.session import materialize
from recadero.sources.operational import SourceLocation, open_sources
from recadero.sources.targets import Target, resolve_target_folder
from recadero.warehouse import model
from recadero.warehouse.model import FOREIGN_KEYS, LoadSettings, TableReader

logger = logging.getLogger(__name__)


def referential_integrity(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Count the null, sentinel, orphan and matched keys of every relationship in the star schema.

    ``source`` is a published warehouse, or operational tables from which one is built first.
    """
    return check_references(published_or_built(spark, source).read)


def constraint_report(
    spark: SparkSession,
    source: SourceLocation,
    target: Target = None,
    *,
    publish_if_passed: bool = False,
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Stage a refresh and count its not-null and unique constraint violations.

    Rows are never modified. The staged tables are published only if ``publish_if_passed`` is set
    and every check passes. To accept them as is, run ``resume_refresh``, which then only has to
    publish them.
    """
    folder = resolve_target_folder(spark, target, "warehouse")
    staged = prepare(open_sources(spark, source), folder, settings)
    report_df = check_constraints(staged.read)
    if publish_if_passed:
        report_df = materialize(report_df)
        if failed_count := report_df.filter(~col("passed")).count():
            logger.warning("%d rules are broken; nothing was published", failed_count)
        else:
            publish(staged)
    return report_df


def check_references(read_table: TableReader) -> DataFrame:
    """Build the ``referential_integrity`` report for any set of warehouse tables."""
    tables = {table: read_table(table) for table in model.TABLES}
    parents = {
        child: {column: tables[parent] for column, parent in keys.items()}
        for child, keys in FOREIGN_KEYS.items()
    }
    parent_by_column = {
        column: name for keys in FOREIGN_KEYS.values() for column, name in keys.items()
    }
    categories = ("null", "sentinel", "orphan", "matched")
    return foreign_key_counts(tables, parents, UNKNOWN_KEY, expect_intact=True).select(
        "child_table",
        "child_column",
        map_lookup(col("child_column"), parent_by_column).alias("parent_table"),
        "total_rows",
        *(col(f"{category}_rows").alias(f"{category}_keys") for category in categories),
    )


def check_constraints(read_table: TableReader) -> DataFrame:
    """Build the ``constraint_report`` output for any set of warehouse tables."""
    checks = []
    for table in model.TABLES:
        df = read_table(table)
        if required_columns := model.NOT_NULL_COLUMNS.get(table):
            null_count_exprs = {
                column: f"count_if({column} IS NULL)" for column in required_columns
            }
            checks.append(_count_violations(table, df, "not_null", null_count_exprs))
        checks.append(_count_duplicate_keys(table, df))
        for column in model.UNIQUE_COLUMNS.get(table, ()):
            duplicate_count_exprs = {
                column: f"count({column}) - count(DISTINCT {column})"
            }
            checks.append(_count_violations(table, df, "unique", duplicate_count_exprs))
    return union_all(checks).withColumn("passed", col("violations") == 0)


def _count_duplicate_keys(table: str, df: DataFrame) -> DataFrame:
    """Count duplicate surrogate keys. Keys are dense, so 64-bit bitmaps keep the shuffle small."""
    key = model.get_surrogate_key_column(table)
    bitmaps_df = df.groupBy(shiftright(key, 6)).agg(
        count(key).alias("keys"),
        F.expr(f"bit_or(shiftleft(1L, int({key} & 63))) AS seen"),
    )
    return _count_violations(
        table, bitmaps_df, "unique", {key: "zeroifnull(sum(keys - bit_count(seen)))"}
    )


def _count_violations(
    table: str, df: DataFrame, rule: str, count_exprs: dict[str, str]
) -> DataFrame:
    """Return one report row per entry in ``count_exprs``, which maps columns to SQL aggregates."""
    map_args = ", ".join(f"'{column}', {expr}" for column, expr in count_exprs.items())
    return df.selectExpr(
        f"explode(map({map_args})) AS (column_name, violations)"
    ).selectExpr(
        f"'{table}' AS table_name", "column_name", f"'{rule}' AS rule", "violations"
    )
