"""Text operators for counting, comparing, ranking and indexing words."""
