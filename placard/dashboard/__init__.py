"""Datasets for dashboard panels and drop-downs. Rendering is left to the caller."""
