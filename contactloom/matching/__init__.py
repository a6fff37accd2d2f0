"""Fuzzy matching of duplicates that exact keys miss, and imputation of values missing from loads."""
