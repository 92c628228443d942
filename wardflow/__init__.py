"""Batch and streaming analytics for intensive-care monitor data, on Spark."""

from wardflow.settings import DEFAULTS, Settings, Vital

__all__ = ["DEFAULTS", "Settings", "Vital"]
