"""Data sources and sinks: input tables, landing directories and stored results."""
