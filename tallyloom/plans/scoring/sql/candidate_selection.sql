WITH checked AS (
    SELECT *,
           CASE WHEN coalesce(experience, -1) < 0 THEN 'experience'
                WHEN coalesce(language_level, -1) NOT BETWEEN 0 AND 3 THEN 'language_level'
                WHEN coalesce(spreadsheet_level, -1) NOT BETWEEN 0 AND 3 THEN 'spreadsheet_level'
                WHEN coalesce(degree_level, -1) NOT BETWEEN 0 AND 3 THEN 'degree_level'
                WHEN vacancy_id IS NULL THEN 'vacancy_id' END AS reason
    FROM applications
), decided AS (
    SELECT application_id, vacancy_id,
           CASE WHEN reason IS NOT NULL THEN 'invalid'
                WHEN row_number() OVER (PARTITION BY vacancy_id, reason ORDER BY application_id) <= 10 THEN 'admitted'
                ELSE 'over_quota' END AS status,
           reason,
           CASE WHEN status = 'admitted' THEN 1.5 * experience + language_level + spreadsheet_level + degree_level
           END::DECIMAL(12, 1) AS score
    FROM checked
)
SELECT *,
       CASE WHEN score < 8 THEN 'No prioritat' WHEN score < 12 THEN 'Candidat/da adequat/da'
            WHEN score >= 12 THEN 'Prioritat alta' END AS tier,
       CASE WHEN status = 'admitted'
            THEN row_number() OVER (PARTITION BY vacancy_id, status ORDER BY score DESC, application_id) END AS place
FROM decided
