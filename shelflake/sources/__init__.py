"""Data sources and sinks: feeds, CSV extracts, the database and lake tables."""
