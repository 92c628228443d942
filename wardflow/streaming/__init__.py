"""Structured Streaming jobs over the live monitor feed and the gate log."""
