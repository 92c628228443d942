"""Output storage: scratch space for intermediate tables, and atomically published releases."""
