"""Batch jobs that update a database or write an export."""
