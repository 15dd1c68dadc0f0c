"""Queries for assets, maintenance and fleet metrics."""
