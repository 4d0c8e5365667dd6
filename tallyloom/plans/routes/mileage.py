"""Derive stops, detours and trip mileage from the walks of a road network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import first_failed_check
from tallyloom.functions.delimited import split_plain
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.routes.network import RoadNetwork
from tallyloom.sources.text_files import LINE_KEY

TRIP_FIELDS = ("employee", "matrix", "origin", "destination")


def explode_walk_stops(network: RoadNetwork) -> DataFrame:
    """Return one row per walk and visited town, with a zero-based ``step_no`` and the cumulative ``km_so_far``."""
    stops = F.posexplode(F.arrays_zip("towns", "km_so_far")).alias("step_no", "stop")
    return (
        network.walks()
        .select("file_name", "origin", stops)
        .select(
            "file_name",
            "origin",
            "step_no",
            F.col("stop.towns").alias("town"),
            "stop.km_so_far",
        )
    )


def compute_detours(network: RoadNetwork) -> DataFrame:
    """Compute greedy minus shortest distance per connected pair; null if the walk never reaches the destination."""
    greedy_distances = (
        explode_walk_stops(network)
        .withColumnsRenamed({"town": "destination", "km_so_far": "greedy_km"})
        .drop("step_no")
    )
    # Force a sort-merge join: Spark estimates the stops' size from the compressed walks and would broadcast them.
    joined = network.shortest_distances().join(
        greedy_distances.hint("merge"), ["file_name", "origin", "destination"], "left"
    )
    return joined.withColumn("detour_km", F.col("greedy_km") - F.col("shortest_km"))


def resolve_trip_routes(lines: DataFrame, network: RoadNetwork) -> DataFrame:
    """Return the ``status``, ``route`` and ``km`` of each ``employee;matrix;origin;destination`` line.

    The next town never depends on the destination, so each route is a prefix of its origin's walk. Trips are
    joined to those walks, which are computed only for towns that appear as a trip origin.
    """
    fields = split_plain(F.col("line_text"), ";")
    valid_fields = F.when(F.array_size(fields) == len(TRIP_FIELDS), fields)
    trips = lines.select(
        *LINE_KEY,
        *(
            F.get(valid_fields, index).alias(name)
            for index, name in enumerate(TRIP_FIELDS)
        ),
    )
    origins = trips.select("matrix", "origin").toDF(*network.towns.columns)
    walks = network.walks(origins).withColumnRenamed("file_name", "matrix")
    destinations = network.towns.toDF("matrix", "destination").withColumn(
        "is_known", F.lit(True)
    )
    enriched_trips = join_lookup(
        join_lookup(trips, destinations, ["matrix", "destination"]),
        walks,
        ["matrix", "origin"],
    )

    stop_count = F.array_position("towns", F.col("destination")).cast("int")
    failure_reason = first_failed_check(
        {
            "malformed": F.col("employee").isNotNull(),
            "unknown_town": F.col("is_known") & F.col("towns").isNotNull(),
            "unreachable": stop_count > 0,
        }
    )
    return enriched_trips.select(
        *LINE_KEY,
        "employee",
        F.coalesce(failure_reason, F.lit("ok")).alias("status"),
        F.when(
            stop_count > 0, F.array_join(F.slice("towns", 1, stop_count), ";")
        ).alias("route"),
        F.get("km_so_far", stop_count - 1).alias("km"),
    )
