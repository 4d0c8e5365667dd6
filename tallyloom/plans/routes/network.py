"""Nearest-neighbour walks and all-pairs shortest distances over the edges of multiple distance matrices.

Each matrix is split into partitions that fit in a task; a small matrix is a single partition. Apart from these
partitions, the largest object held in memory is one matrix row or one walk.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.columns import with_pushdown_barrier
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.routes import dense
from tallyloom.session import materialize

CELLS_PER_TASK = 2**21
TOWNS_PER_BAND = 256

_WALK_SCHEMA = "file_name string, origin string, towns array<string>, km_so_far array<bigint>, stalled boolean"
_DISTANCE_SCHEMA = "file_name string, origin string, destination string, shortest_km bigint, bands bigint"


class RoadNetwork:
    """A graph built from ``matrices.parse_edges``, stored as one adjacency list per town, sorted by distance."""

    def __init__(self, edges: DataFrame):
        endpoints = edges.select("*", F.explode(F.array("src", "dst")).alias("town"))
        out_edge = F.when(
            F.col("town") == F.col("src"), F.struct("km", "dst_order", "dst")
        )
        adjacency = endpoints.groupBy("file_name", "town").agg(
            F.sort_array(F.collect_list(out_edge)).alias("exits")
        )
        self._exits = materialize(adjacency, "exits")
        self._sizes = self._exits.groupBy("file_name").agg(F.count("*").alias("size"))
        self.towns = self._exits.select("file_name", "town")

    def walks(
        self, origins: DataFrame | None = None, cells_per_task: int = CELLS_PER_TASK
    ) -> DataFrame:
        """Return one walk per town, or per town in ``origins``, with its ``towns`` and cumulative ``km_so_far``.

        A walk greedily follows the shortest edge to an unvisited town until there is none, breaking ties by
        column order. The result is not necessarily a shortest path.

        Each task receives a block of walks and adjacency lists truncated to fit. In a very large matrix, a walk may
        occasionally exhaust a truncated list. It then advances one step through a join with the full lists and
        resumes in the next iteration.
        """
        edges_per_town = F.ceil(cells_per_task / F.col("size")).cast("int")
        num_blocks = F.ceil(F.col("size") / edges_per_town)
        nearest_edges = join_lookup(self._exits, self._sizes, ["file_name"]).select(
            "file_name",
            "town",
            F.slice("exits", 1, edges_per_town).alias("exits"),
            (F.size("exits") > edges_per_town).alias("has_more"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        )
        start_towns = (
            self.towns
            if origins is None
            else self.towns.join(origins.distinct(), self.towns.columns, "left_semi")
        )
        active_walks = start_towns.selectExpr(
            "file_name",
            "town as origin",
            "array(town) as towns",
            "array(0L) as km_so_far",
        )
        completed_dfs = []
        while True:
            bucketed_walks = join_lookup(
                active_walks, self._sizes, ["file_name"]
            ).withColumn("block", F.pmod(F.hash("origin"), num_blocks))
            grouped = [
                df.toDF(*df.columns).groupBy("file_name", "block")
                for df in (bucketed_walks, nearest_edges)
            ]
            advanced_walks = materialize(
                grouped[0]
                .cogroup(grouped[1])
                .applyInArrow(dense.advance_walks, _WALK_SCHEMA),
                "walks",
            )
            completed_dfs.append(advanced_walks.filter("not stalled"))
            if advanced_walks.filter("stalled").isEmpty():
                return reduce(DataFrame.union, completed_dfs).drop("stalled")
            fallback_walks = materialize(
                self._take_nearest_exit(advanced_walks.filter("stalled")), "walks"
            )
            completed_dfs.append(fallback_walks.filter("stalled"))
            active_walks = fallback_walks.filter("not stalled")

    def shortest_distances(self, towns_per_band: int = TOWNS_PER_BAND) -> DataFrame:
        """Return the ``shortest_km`` for each ordered pair of distinct, connected towns.

        Uses blocked Floyd-Warshall. The towns of each matrix are hash-partitioned into bands. Each iteration relaxes
        every tile through one pivot band, which requires three other tiles.
        """
        band_counts = self._sizes.select(
            "file_name", F.ceil(F.col("size") / towns_per_band).alias("bands")
        )
        edges = join_lookup(self._exits, band_counts, ["file_name"]).select(
            "*", F.inline("exits")
        )
        distances = edges.selectExpr(
            "file_name",
            "town as origin",
            "dst as destination",
            "km as shortest_km",
            "bands",
        )
        completed_dfs = []
        for pivot in count():
            relaxed = materialize(_relax_through_pivot(distances, pivot), "distances")
            completed_dfs.append(relaxed.filter(F.col("bands") == pivot + 1))
            distances = relaxed.filter(F.col("bands") > pivot + 1)
            if distances.isEmpty():
                return reduce(DataFrame.union, completed_dfs).drop("bands")

    def _take_nearest_exit(self, walks: DataFrame) -> DataFrame:
        """Advance each walk one step using the full adjacency list. Walks that remain ``stalled`` are complete."""
        joined = join_lookup(
            walks.withColumn("town", F.element_at("towns", -1)),
            self._exits,
            ["file_name", "town"],
        )
        next_town = F.col("there")
        is_stalled = F.col("there").isNull()
        total_km = F.element_at("km_so_far", -1) + F.get(
            "exits.km", F.array_position("exits.dst", next_town).cast("int") - 1
        )
        return joined.withColumn(
            "there",
            with_pushdown_barrier(F.get(F.array_except("exits.dst", "towns"), 0)),
        ).select(
            "file_name",
            "origin",
            F.array_compact(F.array_append("towns", next_town)).alias("towns"),
            F.array_compact(F.array_append("km_so_far", total_km)).alias("km_so_far"),
            is_stalled.alias("stalled"),
        )


def _relax_through_pivot(distances: DataFrame, pivot: int) -> DataFrame:
    def explode_target_bands(band_col: str) -> Column:
        return F.explode(
            F.when(
                F.col(band_col) == pivot, F.expr("sequence(0, bands - 1)")
            ).otherwise(F.array(band_col))
        )

    cells = (
        distances.withColumns(
            {
                f"{endpoint}_band": F.pmod(F.hash(endpoint), "bands")
                for endpoint in ("origin", "destination")
            }
        )
        .withColumn("row_band", explode_target_bands("origin_band"))
        .withColumn("column_band", explode_target_bands("destination_band"))
    )
    relax = dense.relax_tile
    tiles = cells.groupBy("file_name", "row_band", "column_band")
    return tiles.applyInArrow(
        lambda key, tile: relax(key, tile, pivot), _DISTANCE_SCHEMA
    )
