SELECT * EXCLUDE (team_no) FROM ${team_totals}
