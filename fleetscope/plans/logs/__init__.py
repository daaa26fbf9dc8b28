"""Jobs that process the collected log lines."""
