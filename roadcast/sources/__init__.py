"""Readers: stored tables, the road catalog, speed history and topic streams."""
