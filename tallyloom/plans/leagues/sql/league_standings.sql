SELECT * EXCLUDE (team_no), row_number() OVER (PARTITION BY file_name ORDER BY points DESC, team_no) AS place
FROM ${team_totals}
