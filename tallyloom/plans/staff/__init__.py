"""Employee form cleaning, enrichment, raise calculations and salary summaries."""
