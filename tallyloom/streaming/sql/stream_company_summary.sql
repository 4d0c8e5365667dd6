SELECT company_id, country, transactions, mean_amount, volume_class
FROM ${marketing_view} JOIN ${company_volume_class} USING (company_id)
