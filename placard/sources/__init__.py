"""Data sources and sinks: input tables, feeds, landing folders and warehouse tables."""
