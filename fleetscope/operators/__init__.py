"""General-purpose DataFrame operators. None requires all rows of a hot key in a single task."""
