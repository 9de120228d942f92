"""Structured Streaming: the continuous load of landing export files and running daily totals."""
