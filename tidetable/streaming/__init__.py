"""Structured Streaming support: resumable jobs, windowing and per-key state."""
