"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.joins import join_lookup
from tallyloom.session import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges from ``high`` to ``low`` ids to one edge from each vertex to the minimum id in its component.

    The minimum id itself gets no row. Each step is materialized, and the number of iterations is logarithmic in the
    component size. Neighbours are only aggregated to their minimum, so there is no limit on vertex degree.
    """
    edges_df = materialize(edges_df.select("high", "low").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "links")), "links"
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that vertex's minimum neighbour, if it has a lower one."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each vertex and all its lower neighbours to the minimum id among them."""
    joined_df = join_lookup(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def _min_neighbours(edges_df: DataFrame, key: str) -> DataFrame:
    return (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("lowest"))
        .withColumnRenamed("high", key)
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every vertex that has a lower neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees_df.filter("is_high = 1 and degree > 1").isEmpty()
