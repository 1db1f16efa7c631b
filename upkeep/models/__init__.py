"""Per-series forecast models, fit for every request in parallel."""
