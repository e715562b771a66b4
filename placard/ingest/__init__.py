"""Conversion between the source's CSV pages and typed tables."""
