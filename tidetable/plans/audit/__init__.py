"""Jobs that process audit records from a watched folder, a raw topic and a typed topic."""
