"""Jobs that process scrape targets and their metric samples."""
