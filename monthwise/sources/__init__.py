"""Readers for raw tables, survey exports and service documents, plus output storage."""
