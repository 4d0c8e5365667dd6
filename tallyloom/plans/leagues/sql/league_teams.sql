SELECT file_name, team, team_no FROM ${team_totals}
