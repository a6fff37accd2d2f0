"""Readers and writers for raw inputs, CSV and JSON files, and the published tables."""
