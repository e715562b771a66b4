"""Each location's latest graded inspection, and the summaries derived from it."""
