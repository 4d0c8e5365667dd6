WITH lines AS (
    SELECT * FROM ${quoted_fields} WHERE feed = 'sheets'
), headers AS (
    SELECT file_name, list_transform(f, lambda name, place:
        CASE place WHEN 1 THEN 'row_id' WHEN 15 THEN 'job_title' ELSE replace(name, ' ', '_') END) AS names
    FROM lines
    WHERE line_no = 4
), arranged AS (
    SELECT file_name, line_no,
           list_transform(
               ['row_id', 'first_name', 'surnames', 'national_id', 'origin_country', 'city', 'birth_day',
                'birth_month', 'birth_year', 'gender', 'monthly_salary', 'has_children', 'no_children', 'job_group',
                'job_title', 'num_children', 'has_car', 'annual_km', 'fuel_use', 'city_temperature'],
               lambda name: f[list_position(names, name)]) AS texts,
           list_transform(texts, lambda x: CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN x END) AS integers,
           list_transform(texts, lambda x: CASE x WHEN 'True' THEN true WHEN 'False' THEN false END) AS flags,
           list_transform(texts, lambda x:
               CASE WHEN regexp_full_match(x, '[0-9.eE+-]+') THEN try_cast(x AS DOUBLE) END) AS numbers
    FROM lines JOIN headers USING (file_name)
    WHERE line_no > 4 AND len(f) = len(names)
)
SELECT file_name, line_no, try_cast(integers[1] AS BIGINT) AS row_id, texts[2] AS first_name, texts[3] AS surnames,
       texts[4] AS national_id, texts[5] AS origin_country, texts[6] AS city,
       try_cast(integers[7] AS INT) AS birth_day, try_cast(integers[8] AS INT) AS birth_month,
       try_cast(integers[9] AS INT) AS birth_year, texts[10] AS gender, texts[11] AS monthly_salary,
       flags[12] AS has_children, flags[13] AS no_children, texts[14] AS job_group, texts[15] AS job_title,
       try_cast(integers[16] AS INT) AS num_children, flags[17] AS has_car, numbers[18] AS annual_km,
       numbers[19] AS fuel_use, numbers[20] AS city_temperature
FROM arranged
