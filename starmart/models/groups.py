"""Connected-component analyses that identify dispatch zones and duplicate client records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_replace,
    substring_index,
    when,
)

from starmart.functions.text import clean_text, has_meaningful_text
from starmart.operators.components import connected_components
from starmart.operators.lookups import with_group_totals
from starmart.reports.mart import MartLike, open_mart
from starmart.rules import UNKNOWN_ID
from starmart.sources.operational import SourceLike, open_source

# Shifts the positive courier ids below all site ids, so a component's lowest node is a courier.
_COURIER_OFFSET = -(2**63)


def courier_site_networks(
    spark: SparkSession, data: MartLike, *, min_services: int = 5
) -> DataFrame:
    """Find connected components of couriers and sites, each identified by its lowest courier id.

    An edge connects a courier and a site if they share at least ``min_services`` services.
    """
    courier = col("id_mensajero")
    site = col("id_sede")
    services = open_mart(spark, data).services("id_mensajero", "id_sede")
    pairs = services.filter((courier != UNKNOWN_ID) & (site != UNKNOWN_ID)).groupBy(
        courier, site
    )
    edges = pairs.count().filter(col("count") >= min_services)
    components = connected_components(
        edges.select((courier + _COURIER_OFFSET).alias("courier"), site)
    )

    node = col("node")
    is_courier = col("node") < 0
    size_aggregates = [
        count_if(is_courier).alias("network_couriers"),
        count_if(~is_courier).alias("network_sites"),
    ]
    return with_group_totals(components, "component", "node", *size_aggregates).select(
        when(is_courier, "courier").otherwise("site").alias("member_kind"),
        when(is_courier, node - _COURIER_OFFSET).otherwise(node).alias("member_id"),
        (col("component") - _COURIER_OFFSET).alias("network_id"),
        "network_couriers",
        "network_sites",
    )


def _normalize_name(name: Column) -> Column:
    return when(has_meaningful_text(name), lower(clean_text(name)))


def _normalize_tax_number(tax_number: Column) -> Column:
    """Strip the check digit, a spreadsheet's trailing ``.0``, separators and leading zeros."""
    base_number = substring_index(clean_text(tax_number), "-", 1)
    digits = regexp_replace(base_number, r"\.0\z|[^0-9]", "")
    return nullif(ltrim(digits, lit("0")), lit(""))


def duplicate_client_groups(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Assign each client to a duplicate group by transitively matching on name or tax number.

    Each record is linked only to the lowest id sharing a match key, which avoids all-pairs edges.
    """
    clients = (
        open_source(spark, source)
        .table("cliente")
        .withColumnRenamed("cliente_id", "node")
    )
    match_keys = array(
        concat(lit("name "), _normalize_name(col("nombre"))),
        concat(lit("tax "), _normalize_tax_number(col("nit_cliente"))),
    )
    client_keys = clients.select("node", explode(match_keys).alias("key")).dropna()
    edges = with_group_totals(client_keys, "key", "node", F.min("node").alias("lowest"))
    components = connected_components(edges.select("node", "lowest"))
    groups = with_group_totals(
        components, "component", "node", count("*").alias("size")
    )
    return clients.join(groups, "node", "left").select(
        col("node").alias("id_cliente"),
        coalesce("component", "node").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
