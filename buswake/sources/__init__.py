"""Data sources and sinks: tables, topics, feeds and export files."""
