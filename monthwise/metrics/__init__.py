"""Metric definitions. Each takes DataFrames and a period, and returns a DataFrame."""
