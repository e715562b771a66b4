"""Geospatial analysis of grades: grid aggregation, nearest alternatives and hotspots."""
