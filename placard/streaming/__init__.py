"""Streaming jobs that update tables incrementally instead of rebuilding them daily.

The source reports visits months late, so no stream sets a watermark and late rows are never dropped. Results
are independent of arrival order, batch boundaries and restarts. Tables used for lookups are bucketed by location,
so each micro-batch reads only the buckets for its own locations.
"""
