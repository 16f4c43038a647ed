"""Data sources and sinks: input tables, raw text dumps, scratch storage and persisted results."""
