"""Batch and streaming readers for input tables in files, topics and databases."""
