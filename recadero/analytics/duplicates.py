"""Entity resolution for manually entered client records and delivery addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from recadero.functions.text import has_text, normalise_text
from recadero.operators.graph import connected_components, edges_by_shared_value
from recadero.operators.joins import salted_join
from recadero.operators.reshape import grand_total
from recadero.sources.operational import SourceLocation, open_sources
from recadero.warehouse.star import LiveStarSchema


def client_duplicate_groups(spark: SparkSession, source: SourceLocation) -> DataFrame:
    """Group duplicate client records linked transitively by a shared name or site address."""
    sources = open_sources(spark, source)
    clients = sources.clients.select("cliente_id")
    names = sources.clients.filter(has_text(col("nombre"))).select(
        "cliente_id", normalise_text(col("nombre")).alias("text")
    )
    sites_with_address = sources.sites.filter(
        col("ciudad_id").isNotNull() & has_text(col("direccion"))
    )
    client_sites = salted_join(
        sites_with_address, clients, "cliente_id", "left_semi", spread_by="sede_id"
    )
    addresses = client_sites.select(
        "cliente_id", "ciudad_id", normalise_text(col("direccion")).alias("text")
    )
    # Only addresses have a city, so a name never matches an address with the same text.
    match_keys = addresses.unionByName(names, allowMissingColumns=True)
    components = connected_components(edges_by_shared_value(match_keys, "cliente_id"))

    group_sizes = components.groupBy("root").agg((count("*") + 1).alias("group_size"))
    group_members = salted_join(
        components, group_sizes, "root", spread_by="node"
    ).unionByName(group_sizes.withColumn("node", col("root")))
    return clients.join(group_members, col("cliente_id") == col("node"), "left").select(
        "cliente_id",
        coalesce("root", "cliente_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def approx_frequent_destinations(
    spark: SparkSession, source: SourceLocation, *, min_share: float = 0.0015
) -> DataFrame:
    """Find the delivery addresses that receive at least ``min_share`` of all services.

    Services are pre-aggregated by destination id, so each address is normalised and shuffled only
    once. This costs no more than building a sketch and gives exact counts.
    """
    sources = open_sources(spark, source)
    valid_destinations = sources.destinations.filter(
        col("ciudad_id").isNotNull() & has_text(col("direccion"))
    )
    address_counts = (
        LiveStarSchema(sources)
        .active_services("destino_id")
        .groupBy(col("destino_id").alias("id"))
        .count()
        .join(valid_destinations, "id")
        .groupBy("ciudad_id", normalise_text(col("direccion")).alias("address"))
        .agg(F.sum("count").alias("approx_services"))
    )
    return address_counts.withColumn(
        "total_services", grand_total(address_counts, "approx_services")
    ).filter(col("approx_services") >= min_share * col("total_services"))
