-- The forms with their texts decoded once and their spellings unified.
WITH texts AS (
    SELECT DISTINCT unnest([first_name, surnames, origin_country, city, job_title]) AS raw FROM staff_survey
), bytes AS (
    -- The text lists the Windows-1252 characters of the bytes from 128 on, with a space for each unused byte.
    SELECT raw, list_transform(regexp_extract_all(raw, '(?s).'), lambda c: CASE WHEN unicode(c) <= 255 THEN unicode(c)
        ELSE 127 + nullif(instr('€ ‚ƒ„…†‡ˆ‰Š‹Œ Ž  ‘’“”•–—˜™š›œ žŸ', c), 0) END) AS codes
    FROM texts
    WHERE raw <> ''
), decoded AS (
    SELECT raw, try(decode(unhex(array_to_string(list_transform(codes, lambda b: printf('%02x', b)), '')))) AS fixed
    FROM bytes
    WHERE list_count(codes) = len(codes)
), forms AS (
    SELECT * REPLACE (
        coalesce((SELECT fixed FROM decoded WHERE raw = first_name), first_name) AS first_name,
        coalesce((SELECT fixed FROM decoded WHERE raw = surnames), surnames) AS surnames,
        coalesce((SELECT fixed FROM decoded WHERE raw = origin_country), origin_country) AS origin_country,
        coalesce((SELECT fixed FROM decoded WHERE raw = city), city) AS city,
        coalesce((SELECT fixed FROM decoded WHERE raw = job_title), job_title) AS job_title
    )
    FROM ${forms_without_nan}
)
SELECT * REPLACE (
    CASE WHEN gender IN ('Dona', 'F') THEN 'D' WHEN gender IN ('Home', 'M') THEN 'H' ELSE gender END AS gender,
    CASE job_title WHEN 'Data Analyst' THEN 'Data analyst' WHEN 'Analyst' THEN 'Analista'
         WHEN 'Admin.' THEN 'Administratiu' WHEN 'Cap de Projecte' THEN 'Cap de projecte'
         WHEN 'Project lead' THEN 'Cap de projecte' ELSE job_title END AS job_title
)
FROM forms
