"""Structured Streaming jobs.

Each ``start_*`` function starts a query that incrementally updates an output folder from a stream,
and returns that query. Each ``stream_*`` function runs one of these queries on an input table until
all available data is processed, and returns the result. Restarting with the same output folder
resumes from the checkpoint.
"""
