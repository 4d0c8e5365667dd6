"""Sales analyses: trends, concentration, seasonality, distributions and product performance."""
