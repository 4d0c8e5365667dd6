WITH rules(column_name, old_value, new_value) AS (VALUES
    ('first_name', 'Nèvia', 'Nevia'), ('origin_country', 'Valdòria', 'Valdoria'),
    ('city', 'Brünvald', 'Brunvald'), ('city', 'Solència', 'Solencia'), ('city', 'Peñarel', 'Penarel'),
    ('gender', 'd', 'D'), ('gender', 'h', 'H'),
    ('monthly_salary', 'mil vuit-cents', '1800'), ('monthly_salary', 'dos mil', '2000'),
    ('monthly_salary', 'tres mil', '3000'), ('monthly_salary', 'a convenir', 'n/d')
), answers AS (
    UNPIVOT ${repaired_forms} ON first_name, origin_country, city, gender, monthly_salary
    INTO NAME column_name VALUE old_value
)
SELECT row_id, column_name, old_value, new_value FROM answers JOIN rules USING (column_name, old_value)
