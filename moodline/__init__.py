"""Sentiment timelines for streams and archives of short posts, built on Apache Spark."""

__version__ = "0.1.0"
