"""Star schema for reporting tools."""
