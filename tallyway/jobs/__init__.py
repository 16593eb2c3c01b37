"""File-to-file jobs. Each takes paths, runs to completion and raises on failure."""
