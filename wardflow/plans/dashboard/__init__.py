"""Datasets for the clinical dashboard."""
