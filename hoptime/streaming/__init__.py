"""Structured Streaming jobs.

Each job owns an output directory for its tables and checkpoint, and has a `start` method that takes
the input stream. A job can be stopped at any point and restarted on the same directory without
losing or duplicating rows.
"""
