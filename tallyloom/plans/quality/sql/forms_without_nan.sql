SELECT * REPLACE (
    if(isnan(annual_km), NULL, annual_km) AS annual_km,
    if(isnan(fuel_use), NULL, fuel_use) AS fuel_use,
    if(isnan(city_temperature), NULL, city_temperature) AS city_temperature
)
FROM staff_survey
