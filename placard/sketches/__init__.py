"""Approximate queries over the full history, for cases where an exact result would shuffle every row."""
