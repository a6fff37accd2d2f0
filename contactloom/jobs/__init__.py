"""Batch jobs that read an input and the current tables, and publish the next version."""
