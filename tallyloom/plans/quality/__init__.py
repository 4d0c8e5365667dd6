"""Data quality: profiles, key audits and consistency rules on the raw tables."""
