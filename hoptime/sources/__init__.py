"""Data sources and sinks: input tables, inboxes, the poll archive and output tables."""
