"""Row-level diff of two warehouses: added, removed, changed and rekeyed rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from recadero.domain import NO_INCIDENT_KEY, UNKNOWN_KEY
from recadero.operators.joins import join_lookups
from recadero.operators.keys import RANGE_ID, IdRanges
from recadero.operators.reshape import union_all
from recadero.operators.sizing import TableProfile, estimated_bytes
from recadero.session import dropping_intermediates, materialize, map_concurrently
from recadero.sources.store import Store
from recadero.sources.targets import Target, open_target
from recadero.warehouse import model

CHANGES = "warehouse_changes"


@dropping_intermediates()
def compare_warehouses(
    spark: SparkSession,
    old: str | os.PathLike,
    new: str | os.PathLike,
    target: Target = None,
) -> DataFrame:
    """Write the rows that differ between two warehouses, separating data changes from rekeying.

    Rows are matched on operational ID, or on surrogate key in tables without one. A row is
    ``changed`` if a value differs or a foreign key resolves to a different dimension member, and
    ``rekeyed`` if only surrogate key values differ.
    """
    before, after = (
        Store(spark, folder).require(model.TABLES) for folder in (old, new)
    )
    report_store = open_target(spark, target, CHANGES)
    if report_store.root in (before.root, after.root):
        raise ValueError(
            "the comparison only reads the warehouses; give it a target of its own"
        )

    def diff_dimension(table: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the differing rows and an old-to-new mapping of any changed or removed keys."""
        diff_df = materialize(_diff_rows(*_prepare_diff_inputs(table, before, after)))
        key = model.get_surrogate_key_column(table)
        remap_df = diff_df.filter(col("old").isNotNull() & ~_is_unchanged(key))
        return diff_df, (
            None
            if remap_df.isEmpty()
            else remap_df.select(f"old.{key}", struct(f"new.{key}"))
        )

    dim_diffs = dict(
        zip(model.DIMENSIONS, map_concurrently(spark, diff_dimension, model.DIMENSIONS))
    )
    key_remaps = {
        table: remap_df
        for table, (_, remap_df) in dim_diffs.items()
        if remap_df is not None
    }
    diffs = {
        t: _join_key_remaps(t, diff_df, key_remaps, before)
        for t, (diff_df, _) in dim_diffs.items()
    }
    diffs[model.FACT] = _diff_facts(before, after, key_remaps)
    classified_dfs = (_classify_changes(table, diffs[table]) for table in model.TABLES)
    changes_df = report_store.replace(CHANGES, union_all(classified_dfs))
    report_store.commit(old_version=before.version, new_version=after.version)
    return changes_df


def _prepare_diff_inputs(
    table: str, before: Store, after: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each side as its join keys plus an ``old`` or ``new`` struct of the shared columns."""
    key = model.get_surrogate_key_column(table)
    shared = set(after.read(table).columns) - {model.LOADED_AT}
    columns = [column for column in before.read(table).columns if column in shared]
    has_operational_id = table not in (model.DIM_DATE, model.DIM_TIME, model.FACT)
    join_keys = {
        "row_id": col(model.DIMENSION_KEYS[table][1] if has_operational_id else key)
    }
    if table == model.DIM_INCIDENT:
        # A source incident type may share its ID with the special "no incident" member.
        join_keys["is_special"] = col(key) == NO_INCIDENT_KEY
    old, new = (
        store.read(table)
        .withColumns(join_keys)
        .select(*join_keys, struct(*columns).alias(side))
        for store, side in ((before, "old"), (after, "new"))
    )
    return old, new


def _diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    join_keys = [
        column for column in (RANGE_ID, "row_id", "is_special") if column in new.columns
    ]
    return old.join(new, join_keys, "full").filter(~col("old").eqNullSafe(col("new")))


def _diff_facts(
    before: Store, after: Store, key_remaps: dict[str, DataFrame]
) -> DataFrame:
    """Diff the fact tables, shuffling each only once by range-partitioning on the fact key.

    Key remaps are sent only to the ranges that reference them.
    """
    old, new = _prepare_diff_inputs(model.FACT, before, after)
    larger_df = max(old, new, key=estimated_bytes)
    ranges = IdRanges("row_id", TableProfile(larger_df.select("row_id")).cuts("row_id"))
    partitioned_df = ranges.deal(old)
    for column, lookup_df in _build_remap_lookups(model.FACT, key_remaps).items():
        referenced_keys_df = ranges.references(
            old.select("row_id", f"old.{column}"), column
        )
        partitioned_df = ranges.join(
            partitioned_df.select("*", f"old.{column}"),
            referenced_keys_df.join(lookup_df, column),
            column,
            "left",
        )
    return _diff_rows(partitioned_df, ranges.deal(new))


def _join_key_remaps(
    table: str, diff_df: DataFrame, key_remaps: dict[str, DataFrame], before: Store
) -> DataFrame:
    lookups = _build_remap_lookups(table, key_remaps)
    return join_lookups(
        diff_df.select("*", *(f"old.{column}" for column in lookups)),
        *lookups.values(),
        spread_by="row_id",
        like=before.read(table),
    )


def _build_remap_lookups(
    table: str, key_remaps: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return a remap lookup for each foreign key into a dimension whose keys changed."""
    return {
        column: key_remaps[parent].toDF(column, f"{column}_move")
        for column, parent in model.FOREIGN_KEYS.get(table, {}).items()
        if parent in key_remaps
    }


def _classify_changes(table: str, diff_df: DataFrame) -> DataFrame:
    """Build the change report from ``diff_df``, which must already be joined to its key remaps."""
    key = model.get_surrogate_key_column(table)
    parents = model.FOREIGN_KEYS.get(table, {})

    def is_unchanged_after_remap(column: str) -> Column:
        if column not in parents:
            return _is_unchanged(column)
        old_fk, new_fk = (
            coalesce(f"{side}.{column}", lit(UNKNOWN_KEY)) for side in ("old", "new")
        )
        if f"{column}_move" in diff_df.columns:
            remap = col(f"{column}_move")
            old_fk = when(remap.isNull(), old_fk).otherwise(
                remap[model.get_surrogate_key_column(parents[column])]
            )
        return old_fk.eqNullSafe(new_fk)

    value_columns = (
        column for column in diff_df.schema["old"].dataType.names if column != key
    )
    changed_columns = concat_ws(
        ",",
        *(when(~is_unchanged_after_remap(column), column) for column in value_columns),
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(col("names") != "", "changed")
        .otherwise("rekeyed")
    )
    return diff_df.withColumn("names", changed_columns).select(
        lit(table).alias("table_name"),
        "row_id",
        change_type.alias("change"),
        when(change_type == "changed", col("names")).alias("changed_columns"),
        col(f"old.{key}").alias("old_key"),
        col(f"new.{key}").alias("new_key"),
    )


def _is_unchanged(column: str) -> Column:
    return col(f"old.{column}").eqNullSafe(col(f"new.{column}"))
