"""Referential integrity checks for many foreign keys in a single shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, lit, posexplode, when

from recadero.functions.literals import null_safe_isin
from recadero.operators.idsets import find_missing_ids
from recadero.operators.reshape import union_all


def foreign_key_counts(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, Mapping[str, DataFrame]],
    sentinel: int | None = None,
    *,
    expect_intact: bool = False,
) -> DataFrame:
    """Count the null, sentinel, orphan and matched child rows for each foreign key.

    ``parents[table][column]`` is a DataFrame whose first column holds the referenced ids. The result
    has one row per ``child_table`` and ``child_column``, even for an empty child, and splits its
    ``total_rows`` into ``null_rows``, ``sentinel_rows``, ``orphan_rows`` and ``matched_rows``;
    ``orphan_ids`` counts distinct orphan values.

    Each child is scanned once. Child values and parent ids are unioned and aggregated instead of
    joined, so hot keys are pre-aggregated before the shuffle and duplicate parent ids cause no
    fan-out.

    With ``expect_intact``, an extra scan first compares the id sets, and only foreign keys that
    have orphans are shuffled by individual value. The result is the same.
    """
    foreign_keys = [
        (table, column) for table, columns in parents.items() for column in columns
    ]
    entry_dfs = []
    for table, columns in parents.items():
        offset = foreign_keys.index((table, next(iter(columns))))
        child_values = children[table].select(
            posexplode(array(*columns)).alias("place", "value")
        )
        entry_dfs.append(
            child_values.select(col("place") + offset, "value", lit(1), lit(False))
        )
    for fk_index, (table, column) in enumerate(foreign_keys):
        parent_df = parents[table][column]
        entry_dfs.append(
            parent_df.select(lit(fk_index), parent_df.columns[0], lit(0), lit(True))
        )
    entries = union_all(
        df.toDF("reference", "value", "rows", "in_parent") for df in entry_dfs
    )
    if expect_intact:
        entries = _collapse_matched_values(entries, sentinel)
    fk_indices = entries.sparkSession.range(0, len(foreign_keys), numPartitions=1)
    placeholders = fk_indices.select(
        col("id").cast("int"), lit(None), lit(0), lit(False)
    )

    value = col("value")
    status = (
        when(value.isNull(), "null")
        .when(value == lit(sentinel), "sentinel")
        .when(col("in_parent"), "matched")
        .otherwise("orphan")
    )
    tables, columns = (
        lit(list(names))[col("reference")] for names in zip(*foreign_keys)
    )
    return (
        entries.union(placeholders)
        .groupBy("reference", "value")
        .agg(F.sum("rows").alias("rows"), bool_or("in_parent").alias("in_parent"))
        .groupBy(tables.alias("child_table"), columns.alias("child_column"))
        .agg(
            F.sum("rows").alias("total_rows"),
            *(
                F.sum(when(status == name, col("rows")).otherwise(0)).alias(
                    f"{name}_rows"
                )
                for name in ("null", "sentinel", "orphan", "matched")
            ),
            count_if(status == "orphan").alias("orphan_ids"),
        )
    )


def _collapse_matched_values(entries: DataFrame, sentinel: int | None) -> DataFrame:
    """Replace all matched values with one placeholder id in foreign keys that have no orphans."""
    value = col("value")
    in_parent = col("in_parent")
    is_id = value.isNotNull() & ~value.eqNullSafe(lit(sentinel))
    orphans = find_missing_ids(
        entries.filter(~in_parent), entries.filter(in_parent), "value", "reference"
    )
    violated_fks = [
        fk_index
        for (fk_index,) in orphans.filter(is_id)
        .select("reference")
        .distinct()
        .collect()
    ]
    is_matched = is_id & ~null_safe_isin("reference", violated_fks)
    placeholder_id = 1 if sentinel == 0 else 0
    return entries.withColumns(
        {
            "value": when(is_matched, placeholder_id).otherwise(value),
            "in_parent": in_parent | is_matched,
        }
    )
