"""Structured Streaming jobs that incrementally update stored results and can be stopped and resumed at any point."""
