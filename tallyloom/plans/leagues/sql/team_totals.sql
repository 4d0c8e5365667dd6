WITH matches AS ${match_results},
sides(file_name, line_no, side, team, scored, conceded) AS (
    SELECT file_name, line_no, 1, home_team, home_goals, away_goals FROM matches
    UNION ALL
    SELECT file_name, line_no, 2, away_team, away_goals, home_goals FROM matches
)
SELECT file_name, team, count(*) AS played, sum(scored)::BIGINT AS goals_for, sum(conceded)::BIGINT AS goals_against,
       3 * count(*) FILTER (scored > conceded) + count(*) FILTER (scored = conceded) AS points,
       row_number() OVER (PARTITION BY file_name ORDER BY min([line_no, side])) AS team_no
FROM sides
GROUP BY file_name, team
