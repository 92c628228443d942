"""Data quality checks for stored vitals, nightly drops and CSV files."""
