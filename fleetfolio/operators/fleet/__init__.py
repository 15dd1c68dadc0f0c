"""Operators for fleet assets, maintenance and metrics."""
