"""Rule-based scoring of job candidates, shop and insurance clients, and patients."""
