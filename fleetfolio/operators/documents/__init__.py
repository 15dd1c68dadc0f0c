"""Convert raw files into parse trees, typed fields and queryable tables."""
