"""Column expressions for strings, timestamps, arrays, IP addresses, hardware specs, JSON and YAML."""
