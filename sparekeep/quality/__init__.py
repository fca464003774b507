"""Data quality checks on extracts before they are loaded, and on the warehouse afterwards."""
