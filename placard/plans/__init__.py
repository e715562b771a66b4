"""Multi-step pipelines intended to run on a daily schedule."""
