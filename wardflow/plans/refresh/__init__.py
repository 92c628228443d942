"""Gated nightly refresh and run log reporting."""
