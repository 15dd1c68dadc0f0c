"""Queries for certification reports and their contents."""
