"""Queries that chunk, index and search documents."""
