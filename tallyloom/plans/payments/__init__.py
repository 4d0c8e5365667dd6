"""Card payments: star schema loading, maintenance and business reports."""
