"""Structured Streaming over landing folders of staged sales files."""
