"""Spark jobs that turn messy contact lists and change requests into a normalized directory."""

__version__ = "0.1.0"
