"""Jobs that process browser events from the stored history and the watched input folder."""
