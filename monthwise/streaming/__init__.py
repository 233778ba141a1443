"""Structured Streaming jobs that keep results current between monthly runs."""
