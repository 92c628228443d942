"""Incremental updates to published tables from nightly drops."""
