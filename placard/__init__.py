"""Spark jobs that load, grade and analyse food-safety inspection records."""
