SELECT file_name, first(team ORDER BY goals_for DESC, team_no) AS best_attack, max(goals_for) AS goals_scored,
       first(team ORDER BY goals_against DESC, team_no) AS worst_defence, max(goals_against) AS goals_conceded
FROM ${team_totals}
GROUP BY file_name
