"""Readers with explicit schemas. Invalid records are returned with a rejection reason."""
