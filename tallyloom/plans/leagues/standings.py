"""Compute standings from one file per league, with one match per line in the format ``home<TAB>2-1<TAB>away``.

Ties are broken by the order in which teams first appear in the file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.delimited import split_plain
from tallyloom.functions.text import matches_whole, strip
from tallyloom.operators.ranking import sort_with_rank, with_rank
from tallyloom.sources.text_files import LINE_KEY

POINTS_FOR_WIN, POINTS_FOR_DRAW = 3, 1


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are not valid match results."""
    return lines.filter(~_is_match())


def parse_matches(lines: DataFrame) -> DataFrame:
    """Parse the teams and goals of each played match. Fields after the away team are ignored."""
    fields = split_plain(strip(F.col("line_text")), "\t")
    goals = split_plain(F.get(fields, 1), "-").try_cast("array<bigint>")
    return lines.filter(_is_match()).select(
        *LINE_KEY,
        F.get(fields, 0).alias("home_team"),
        F.get(goals, 0).alias("home_goals"),
        F.get(goals, 1).alias("away_goals"),
        F.get(fields, 2).alias("away_team"),
    )


def compute_team_totals(lines: DataFrame) -> DataFrame:
    """Aggregate matches, goals, points and the ``first_seen`` tiebreaker by league and team. Supports streaming input."""
    team_structs = [
        F.struct(
            F.col(f"{side}_team").alias("team"),
            F.col(f"{side}_goals").alias("scored"),
            F.col(f"{opponent}_goals").alias("conceded"),
            (F.col("line_no") * 2 + side_index).alias("seen_at"),
        )
        for side_index, (side, opponent) in enumerate(
            [("home", "away"), ("away", "home")]
        )
    ]
    team_results = parse_matches(lines).select(
        "file_name", F.inline(F.array(*team_structs))
    )
    scored = F.col("scored")
    conceded = F.col("conceded")
    points = (
        F.when(scored > conceded, POINTS_FOR_WIN)
        .when(scored == conceded, POINTS_FOR_DRAW)
        .otherwise(0)
    )
    return team_results.groupBy("file_name", "team").agg(
        F.count("*").alias("played"),
        F.sum(scored).alias("goals_for"),
        F.sum(conceded).alias("goals_against"),
        F.sum(points).alias("points"),
        F.min("seen_at").alias("first_seen"),
    )


def table(totals: DataFrame) -> DataFrame:
    """Rank the output of ``compute_team_totals`` by points within each league, adding ``place``. Goals do not break ties."""
    return sort_with_rank(
        totals, [F.desc("points"), "first_seen"], within=["file_name"]
    ).drop("first_seen")


def list_teams(totals: DataFrame) -> DataFrame:
    """Return the teams in each league, numbered in order of first appearance, home before away."""
    ranked = with_rank(
        totals.select("file_name", "team", "first_seen"),
        ["first_seen"],
        within=["file_name"],
    )
    return ranked.select("file_name", "team", F.col("place").alias("team_no"))


def find_goal_leaders(totals: DataFrame) -> DataFrame:
    """Return the teams with the most goals scored and the most goals conceded in each league."""
    return totals.groupBy("file_name").agg(
        _team_with_most("goals_for").alias("best_attack"),
        F.max("goals_for").alias("goals_scored"),
        _team_with_most("goals_against").alias("worst_defence"),
        F.max("goals_against").alias("goals_conceded"),
    )


def _is_match() -> Column:
    return matches_whole(strip(F.col("line_text")), r"(?s)[^\t]*+\t\d{1,9}-\d{1,9}\t.*")


def _team_with_most(goals_col: str) -> Column:
    return F.min_by("team", F.struct(-F.col(goals_col), "first_seen"))
