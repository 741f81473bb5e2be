"""Structured Streaming jobs.

Each ``start_*`` function starts a streaming query and returns it. A companion job that takes
``(spark, data_dir)`` replays an archive through that query and returns the final output.
"""
