"""Entry points for league standings. Pass ``folder`` to read result files from it instead of the ``matches`` feed."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans.leagues import standings
from tallyloom.sources.store import Outputs
from tallyloom.sources.text_files import read_feed


def match_results(
    spark: SparkSession, input_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Parse the result files into a typed table with one row per played match."""
    return standings.parse_matches(read_feed(spark, input_dir, "matches", folder))


def league_teams(
    spark: SparkSession, input_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the teams that play in each league, at home or away, in order of first appearance."""
    return standings.list_teams(
        standings.compute_team_totals(read_feed(spark, input_dir, "matches", folder))
    )


def league_standings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None
) -> DataFrame:
    """Build the standings for each league: matches, goals, points and position.

    Writes ``league_tables``. Lines that are not valid match results are written to ``matches_quarantine``.
    """
    lines = read_feed(spark, input_dir, "matches", folder)
    return Outputs(spark, output_dir).replace(
        league_tables=standings.table(standings.compute_team_totals(lines)),
        matches_quarantine=standings.get_rejected_lines(lines),
    )["league_tables"]


def league_extremes(
    spark: SparkSession, input_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Find the teams with the most goals scored and the most goals conceded in each league."""
    return standings.find_goal_leaders(
        standings.compute_team_totals(read_feed(spark, input_dir, "matches", folder))
    )
