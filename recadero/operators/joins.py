"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from recadero.functions.literals import null_safe_isin
from recadero.operators.idsets import compress_key_map, join_compressed_key_map
from recadero.operators.sizing import (
    TableProfile,
    ids_fit_broadcast_hint,
    broadcast_if_small,
    is_auto_broadcastable,
)

_SALT = "_salt"


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    like: DataFrame | TableProfile | None = None,
) -> DataFrame:
    """Run ``df.join(lookup, key, how)`` on a skewed integer key (inner, left, semi or anti join).

    If Spark can broadcast ``lookup``, skew does not matter. Otherwise the rows of each hot key are
    salted across several tasks by a hash of column ``spread_by``, and only those keys' lookup rows
    are replicated. Unlike a random salt, a hash gives a retried task the same rows. ``like`` is a
    proxy for ``df`` that has the same key distribution and is cheaper to sample: a single-column
    DataFrame, or a profile with column ``key`` that is shared with other operators.
    """
    if is_auto_broadcastable(lookup):
        return df.join(lookup, key, how)
    if how == "inner":
        # Spark overestimates the size of a lookup built from joins and could otherwise broadcast
        # ``df`` based on its compressed size.
        lookup = lookup.hint("merge")
    if not isinstance(like, TableProfile):
        like = TableProfile(df.select(key) if like is None else like.toDF(key))
    if not (hot_keys := like.hot_keys(key)):
        return df.join(lookup, key, how)

    num_salts = _salt_count(key, hot_keys)
    salted_df = df.withColumn(_SALT, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [key, _SALT], how).drop(_SALT)


def join_lookups(
    df: DataFrame,
    *lookups: DataFrame,
    spread_by: str,
    like: DataFrame | TableProfile | None = None,
) -> DataFrame:
    """Left-join each lookup on its first column, whose name must match a column of ``df``.

    Hot keys are detected once, from the same columns of ``like``, which defaults to ``df``.
    """
    join_keys = [lookup.columns[0] for lookup in lookups]
    if not isinstance(like, TableProfile):
        like = TableProfile((df if like is None else like).select(join_keys))
    for key, lookup in zip(join_keys, lookups):
        df = salted_join(df, lookup, key, "left", spread_by=spread_by, like=like)
    return df


def join_key_maps(
    df: DataFrame, *key_maps: DataFrame, spread_by: str, like: TableProfile
) -> DataFrame:
    """Left-join id-to-surrogate-key maps, as in ``join_lookups``.

    A map that is too large to broadcast usually fits after ``compress_key_map``, which avoids
    shuffling ``df``. If ``df`` is small, shuffling it is cheaper than compressing the map.
    """
    for key_map in key_maps:
        if (
            not is_auto_broadcastable(key_map)
            and like.slices > 1
            and ids_fit_broadcast_hint(compressed_map := compress_key_map(key_map))
        ):
            df = join_compressed_key_map(
                df, broadcast(compressed_map), *key_map.columns
            )
        else:
            df = join_lookups(df, key_map, spread_by=spread_by, like=like)
    return df


def join_code_tables(df: DataFrame, *code_tables: DataFrame) -> DataFrame:
    """Left-join code tables and other lookups that do not grow with activity, as in ``join_lookups``."""
    for code_table in code_tables:
        df = df.join(broadcast_if_small(code_table), code_table.columns[0], "left")
    return df


def _salt_count(key: str, hot_keys: dict[int | None, int]) -> Column:
    """Return each key's salt count, rounded up to a power of two to limit the IN checks per row."""
    keys_by_count = defaultdict(list)
    for value, count in hot_keys.items():
        keys_by_count[1 << (count - 1).bit_length()].append(value)
    count_exprs = (
        when(null_safe_isin(key, keys), count)
        for count, keys in sorted(keys_by_count.items())
    )
    return coalesce(*count_exprs, lit(1))
