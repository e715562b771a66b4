"""Analyses over the full visit history."""
