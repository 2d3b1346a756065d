"""Data sources and sinks: files, SQL databases and catalog tables."""
