"""Analytical queries over the star schema. Each function takes DataFrames and returns one."""
