"""Graph and geospatial reports on ports, airports and states."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, when

from landfall.functions.codes import HOME_COUNTRY
from landfall.functions.geo import (
    parse_compass_degrees,
    parse_lat_lon,
    is_valid_coordinate,
)
from landfall.functions.text import as_number
from landfall.operators.graphs import (
    connected_components,
    resolve_successor_chains,
    pagerank,
)
from landfall.operators.lookups import count_by
from landfall.operators.nearby import find_nearest_sites, build_proximity_edges
from landfall.session import checkpoint_to_scratch


def _parse_airport_coordinates(airports: DataFrame) -> DataFrame:
    """Parse `coordinates` into `lat` and `lon`, dropping airports with invalid coordinates."""
    lat, lon = parse_lat_lon("coordinates")
    parsed_df = airports.select(
        "iata_code", "coordinates", lat.alias("lat"), lon.alias("lon")
    )
    return parsed_df.filter(is_valid_coordinate("lat", "lon"))


def airport_nearest_station(
    airports: DataFrame, city_temperatures: DataFrame
) -> DataFrame:
    """Return each airport's nearest domestic weather station and its mean temperature."""
    stations = (
        city_temperatures.filter(col("country") == HOME_COUNTRY)
        .select(
            "latitude",
            "longitude",
            as_number("average_temperature").alias("temperature"),
        )
        .groupBy("latitude", "longitude")
        .agg(
            avg("temperature").alias("mean_temperature"),
            parse_compass_degrees("latitude", "N", "S").alias("lat"),
            parse_compass_degrees("longitude", "E", "W").alias("lon"),
        )
        .filter(is_valid_coordinate("lat", "lon"))
        .withColumnsRenamed(
            {"latitude": "station_latitude", "longitude": "station_longitude"}
        )
    )
    locations = _parse_airport_coordinates(airports).distinct()
    return find_nearest_sites(
        locations, stations, tie_break=["station_latitude", "station_longitude"]
    ).select(
        "iata_code",
        "coordinates",
        "station_latitude",
        "station_longitude",
        "distance_km",
        "mean_temperature",
    )


def airport_staffing_areas(
    fact: DataFrame, airports: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Cluster airports into staffing areas and count arrivals per airport and area.

    An area is a connected component of airports linked by edges of at most `radius_km`, identified
    by its minimum code. Only well-formed three-character codes are included.
    """
    locations = _parse_airport_coordinates(
        airports.filter(col("iata_code").rlike(r"\A[A-Z0-9]{3}\z"))
    )
    areas = connected_components(
        build_proximity_edges(
            locations.withColumnRenamed("iata_code", "code"), radius_km
        )
    )
    area_window = Window.partitionBy("area_code")
    return (
        locations.select("iata_code")
        .distinct()
        .join(areas.withColumnRenamed("node", "iata_code"), "iata_code", "left")
        .join(
            count_by(fact, col("arrival_port").alias("iata_code")), "iata_code", "left"
        )
        .withColumn("area_code", coalesce("component", "iata_code"))
        .fillna(0, ["visitors"])
        .select(
            "iata_code",
            "area_code",
            count("*").over(area_window).alias("area_airports"),
            "visitors",
            F.sum("visitors").over(area_window).alias("area_visitors"),
        )
    )


def resolve_merged_ports(fact: DataFrame, mergers: DataFrame) -> DataFrame:
    """Resolve each arrival port to its final successor and total the arrivals per final port.

    `mergers` must have `code` and `successor`. `final_port` is null if a chain ends in a cycle.
    """
    chains = resolve_successor_chains(mergers).selectExpr("code AS arrival_port", "*")
    final_port_visitors = F.sum("visitors").over(Window.partitionBy("final_port"))
    return (
        count_by(fact.filter("arrival_port IS NOT NULL"), "arrival_port")
        .join(chains, "arrival_port", "left")
        .selectExpr(
            "arrival_port",
            "IF(code IS NULL, arrival_port, final) AS final_port",
            "CAST(IF(code IS NULL, 0, hops) AS int) AS hops",
            "visitors",
        )
        .withColumn(
            "final_visitors", when(isnotnull("final_port"), final_port_visitors)
        )
    )


def state_flow_rank(
    fact: DataFrame, ports: DataFrame, state_codes: DataFrame
) -> DataFrame:
    """Compute each state's PageRank over interstate flows from arrival port to destination."""
    states = (
        state_codes.filter("state_code IS NOT NULL")
        .selectExpr("state_code AS node")
        .distinct()
    )
    port_states = ports.selectExpr(
        "city_code AS arrival_port", "state AS source"
    ).distinct()
    flows = checkpoint_to_scratch(
        count_by(fact, "arrival_port", col("destination_state").alias("target"))
        .join(port_states, "arrival_port")
        .join(states.toDF("source"), "source")
        .join(states.toDF("target"), "target")
        .filter("source <> target")
        .groupBy("source", "target")
        .agg(F.sum("visitors").alias("weight"))
    )
    totals = (
        flows.selectExpr("target AS node", "weight AS inward", "0 AS outward")
        .union(flows.selectExpr("source", "0", "weight"))
        .groupBy("node")
        .agg(F.sum("inward").alias("inflow"), F.sum("outward").alias("outflow"))
    )
    return (
        pagerank(states, flows)
        .join(totals, "node", "left")
        .fillna(0, ["inflow", "outflow"])
        .selectExpr("node AS state_code", "inflow", "outflow", "score")
    )
