"""Input tables and the readers that parse their documents and lines into typed rows."""
