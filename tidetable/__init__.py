"""Batch and streaming analytics for orders, scores, audit trails and browser events on Spark."""

__version__ = "0.1.0"
