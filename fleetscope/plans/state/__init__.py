"""Jobs that process the installer state read/write log."""
