"""Change detection and history tables built from full snapshots of the source."""
