"""League standings computed from match result files."""
