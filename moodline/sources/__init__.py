"""Data sources and sinks: the archive, topics and stored tables."""
