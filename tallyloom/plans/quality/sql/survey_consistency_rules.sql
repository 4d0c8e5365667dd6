WITH forms AS ${forms_without_nan}
SELECT row_id, 'mobility_without_car' AS rule_name
FROM forms
WHERE NOT has_car AND coalesce(annual_km, fuel_use) IS NOT NULL
UNION ALL
SELECT row_id, 'fuel_without_mileage' FROM forms WHERE fuel_use IS NOT NULL AND annual_km IS NULL
