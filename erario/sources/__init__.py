"""Data sources and sinks: raw tables, HTTP responses, bronze files and lake tables."""
