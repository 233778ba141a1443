"""Lightweight models fitted on counts that Spark aggregates over the full dataset."""
