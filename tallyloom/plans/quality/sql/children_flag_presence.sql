SELECT has_children_given, no_children_given, count(row_id) AS row_count
FROM (VALUES (true, true), (true, false), (false, true), (false, false)) AS cells(has_children_given, no_children_given)
LEFT JOIN staff_survey
    ON has_children_given = (has_children IS NOT NULL) AND no_children_given = (no_children IS NOT NULL)
GROUP BY ALL
