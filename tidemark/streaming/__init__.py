"""Structured Streaming jobs: feeds and workbooks as file streams."""
