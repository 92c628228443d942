"""Readers that turn stored tables, raw records, CSV files and monitor messages into typed rows."""
