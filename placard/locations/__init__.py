"""Canonical location records and entity resolution across locations."""
