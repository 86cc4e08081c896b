"""Place groups: ports, airports and city names that link to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.operators.graph import connected_components
from portolan.operators.relational import broadcast_if_bounded


def city_key(c) -> F.Column:
    """A city name as a node: lower case, surrounding blanks removed."""
    return F.concat(F.lit("C:"), F.lower(F.trim(c)))


def place_graph(ports: DataFrame, airports_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and links: port to its city, airport to its municipality, port to same-code airports."""
    port_node = F.concat(F.lit("P:"), F.col("port_code"))
    airport_node = F.concat(F.lit("A:"), F.col("ident"))
    port_city = ports.select(port_node.alias("src"), city_key(F.col("port_city")).alias("dst"))
    airport_city = (airports_raw.where(F.col("municipality").isNotNull())
                    .select(airport_node.alias("src"), city_key(F.col("municipality")).alias("dst")))
    coded = airports_raw.where(F.col("iata_code").isNotNull()).select("ident", "iata_code")
    port_airport = ports.select("port_code").distinct().join(
        coded, F.col("port_code") == F.col("iata_code")).select(port_node.alias("src"), airport_node.alias("dst"))
    edges = port_city.unionByName(airport_city).unionByName(port_airport).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = (ports.select(port_node.alias("node"))
             .unionByName(airports_raw.select(airport_node.alias("node")))
             .unionByName(edges.select(F.col("dst").alias("node")))
             .where(F.col("node").isNotNull()).distinct())
    return nodes, edges


def city_link_components(ports: DataFrame, airports_raw: DataFrame) -> DataFrame:
    """``(node, component, size)`` for every port, airport and city node."""
    nodes, edges = place_graph(ports, airports_raw)
    comps = connected_components(nodes, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(broadcast_if_bounded(sizes), "component").select("node", "component", F.col("size").cast("bigint"))
