"""Readers and writers for CSV extracts, databases, versioned tables and scratch storage."""
