"""Estimate stop-to-stop travel times from a live bus feed with Apache Spark."""

__version__ = "0.1.0"
