SELECT company_id, company_name FROM companies ANTI JOIN card_transactions USING (company_id)
