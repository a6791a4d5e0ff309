"""Persistent warehouse tables and the operations that keep them consistent across runs."""
