"""Queries for data ingestion, validation, export and cost reporting."""
