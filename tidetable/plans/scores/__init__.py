"""Jobs that process student scores."""
