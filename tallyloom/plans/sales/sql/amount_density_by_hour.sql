WITH amounts AS (
    SELECT paid_hour, declined, amount::DOUBLE AS x FROM ${amounts_by_hour}
), shapes AS (
    SELECT paid_hour, declined, min(x) AS least, max(x) AS most, stddev_samp(x) * pow(count(*), -0.2) AS h
    FROM amounts
    GROUP BY ALL
    HAVING least < most
), grid AS (
    SELECT *, least - 2 * h + (point_no - 1) * (most - least + 4 * h) / 99 AS grid_amount
    FROM (SELECT *, unnest(generate_series(1, 100))::INT AS point_no FROM shapes)
), curves AS (
    SELECT paid_hour, declined, point_no, grid_amount,
           avg(exp(-pow((grid_amount - x) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN amounts USING (paid_hour, declined)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN density < 1e-12 THEN 0 ELSE density END AS density) FROM curves
