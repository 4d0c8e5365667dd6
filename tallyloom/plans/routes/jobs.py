"""Entry points for the route jobs. ``matrix_folder`` overrides the ``distances`` feed as the source of matrices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.routes import matrices, mileage
from tallyloom.plans.routes.matrices import ISLAND_TOWNS
from tallyloom.plans.routes.network import RoadNetwork
from tallyloom.sources.store import Outputs
from tallyloom.sources.text_files import read_feed


def distance_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    matrix_folder: str | None = None,
    excluded: Sequence[str] = ISLAND_TOWNS,
) -> DataFrame:
    """Parse the distance matrices into the ``distance_edges`` table, dropping the excluded towns."""
    edges = _read_edges(spark, input_dir, matrix_folder, excluded)
    return Outputs(spark, output_dir).table("distance_edges").replace(edges)


def greedy_walks(
    spark: SparkSession,
    input_dir: str,
    *,
    matrix_folder: str | None = None,
    excluded: Sequence[str] = ISLAND_TOWNS,
) -> DataFrame:
    """Build the full nearest-neighbour walk from every town, as a reusable mileage table."""
    return mileage.explode_walk_stops(
        RoadNetwork(_read_edges(spark, input_dir, matrix_folder, excluded))
    )


def route_detours(
    spark: SparkSession,
    input_dir: str,
    *,
    matrix_folder: str | None = None,
    excluded: Sequence[str] = ISLAND_TOWNS,
) -> DataFrame:
    """Compute how many kilometres nearest-neighbour routing adds to the shortest path for each pair of towns."""
    return mileage.compute_detours(
        RoadNetwork(_read_edges(spark, input_dir, matrix_folder, excluded))
    )


def trip_mileage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
    matrix_folder: str | None = None,
    excluded: Sequence[str] = ISLAND_TOWNS,
) -> DataFrame:
    """Write the nearest-neighbour route and distance of every business trip to ``trip_mileage``."""
    network = RoadNetwork(_read_edges(spark, input_dir, matrix_folder, excluded))
    trip_routes = mileage.resolve_trip_routes(
        read_feed(spark, input_dir, "trips", folder), network
    )
    return Outputs(spark, output_dir).table("trip_mileage").replace(trip_routes)


def _read_edges(
    spark: SparkSession, input_dir: str, folder: str | None, excluded: Sequence[str]
) -> DataFrame:
    return matrices.parse_edges(
        read_feed(spark, input_dir, "distances", folder), excluded
    )
