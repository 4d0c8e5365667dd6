SELECT product_id, basket_revenue, new_users,
       CASE WHEN earns AND attracts THEN 'Captador' WHEN earns THEN 'Recurrent' WHEN attracts THEN 'Emergent'
            ELSE 'Estancat' END AS typology
FROM (
    SELECT *, basket_revenue > round_even((avg(basket_revenue) OVER ())::DECIMAL(36, 8), 2) AS earns,
           new_users > round_even((avg(new_users) OVER ())::DECIMAL(36, 8), 2) AS attracts
    FROM ${product_acquisition}
)
