"""Test helpers: synthetic tables, pure-Python reference implementations of the queries, and result comparisons."""
