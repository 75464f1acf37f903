"""Data sinks for output tables and plain text files."""
