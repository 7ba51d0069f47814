"""Credit proposal processing: type casting, KPIs, audits, resubmissions and synthetic data."""
