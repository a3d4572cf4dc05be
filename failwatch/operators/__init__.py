"""DataFrame operators: enrichment, cleaning, quality checks, reports, models."""
