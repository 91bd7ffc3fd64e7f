"""Structured Streaming jobs that keep a database and its reports up to date."""
