"""Hypothesis tests, correlations and approximate aggregates over the cohort."""
