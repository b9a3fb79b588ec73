"""Monitoring jobs for the raw feeds."""
