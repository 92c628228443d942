"""Reporting measures aggregated by slicer."""
